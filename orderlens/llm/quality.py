"""Document quality by attention over passages.

A document is a bag of passages with one label. Each passage is encoded from
its words, its pairs of words and what it looks like; the vectors of the words
are learned together with all else, by hash, without a vocabulary. A gated
attention learns from the documents' labels which passages tell most,
and the score is read from the weighted sum of their encodings. One bad
passage can so decide about a long document without being labelled itself.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.language_id import held_out
from orderlens.llm.words import Words, chunks, counted, is_number, mix, split_words

PASSAGE_WORDS = 60
N_FEATURES = 12
#: Hash buckets of words and pairs of words, and the length of their vectors.
BUCKET_BITS = 14
WORD_SIZE = 8

_symbol = np.zeros(256, bool)
_symbol[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,"]] = True
_upper = np.zeros(256, bool)
_upper[65:91] = True
_stop = np.zeros(256, bool)
_stop[[44, 46]] = True
_line = np.zeros(256, bool)
_line[10] = True
_high = np.arange(256) >= 128


class Passages(NamedTuple):
    """Consecutive passages: the text each belongs to, its features, and its number of words.

    ``words`` holds two hash buckets for each word of all passages in order:
    of the word, and of the word with the one before it in the passage.
    """

    text: np.ndarray
    features: np.ndarray
    size: np.ndarray
    words: np.ndarray


def _buckets(value: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Buckets of each word and of its pair with the word before; words that open a passage are paired with none."""
    before = np.where(opens, np.uint64(0), np.r_[np.zeros(1, np.uint64), value[:-1]])
    return (np.stack([value, mix(value + before * np.uint64(3) + np.uint64(1))], 1) >> np.uint64(64 - BUCKET_BITS)).astype(np.int16)


def passages(words: Words, texts: int) -> Passages:
    """Measure every passage of ``PASSAGE_WORDS`` words; a text without words has one passage of zeros.

    Features: share of distinct words, of words repeated from the one or two
    before, of symbols, capitals, numbers, stops and line breaks, mean word
    length and its spread, non-ASCII share, length, and a flag for no words.
    """
    count = np.bincount(words.text, minlength=texts)
    first = np.cumsum(count) - count
    pieces = np.maximum(1, -(-count // PASSAGE_WORDS))
    text = np.repeat(np.arange(texts), pieces)
    within = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = first[text] + within * PASSAGE_WORDS
    end = np.minimum(start + PASSAGE_WORDS, (first + count)[text])
    n = lengths = end - start
    features = np.zeros((len(text), N_FEATURES))
    features[:, 11] = n == 0
    opens = np.zeros(len(words.hash), bool)
    opens[start[n > 0]] = True
    buckets = _buckets(words.hash, opens) if len(opens) else np.zeros((0, 2), np.int16)
    full = np.flatnonzero(n)
    if not len(full):
        return Passages(text, features, lengths, buckets)
    start, end, n = start[full], end[full], n[full]
    owner = np.repeat(np.arange(len(full)), n)
    order = np.lexsort((words.hash, owner))
    value, of = words.hash[order], owner[order]
    fresh = np.r_[True, (value[1:] != value[:-1]) | (of[1:] != of[:-1])]
    distinct = np.bincount(of[fresh], minlength=len(full))
    h = words.hash
    again = np.zeros(len(h), bool)
    again[1:] |= h[1:] == h[:-1]
    again[2:] |= h[2:] == h[:-2]
    size = words.end - words.start
    left = words.start[start]
    right = np.r_[words.start, len(words.raw)][end]
    last_of_text = end == (first + count)[text[full]]
    right = np.where(last_of_text, words.offsets[text[full] + 1], right)
    width = np.maximum(right - left, 1)
    share = lambda table: counted(table[words.raw], left, right) / width
    total = np.r_[0, np.cumsum(size)]
    square = np.r_[0, np.cumsum(size * size)]
    mean = (total[end] - total[start]) / n
    spread = np.sqrt(np.maximum((square[end] - square[start]) / n - mean * mean, 0))
    features[full, :11] = np.stack(
        [
            distinct / n, counted(again, start, end) / n, share(_symbol) * 5, share(_upper) * 5, counted(is_number(words), start, end) / n,
            counted(_stop[words.raw], left, right) / n, share(_line) * 20, np.log1p(mean), np.log1p(spread), share(_high), n / PASSAGE_WORDS,
        ],
        1,
    )
    return Passages(text, features, lengths, buckets)


def _bags(texts: pa.Array):
    for first, last, raw, offsets in chunks(texts):
        yield first, last, passages(split_words(raw, offsets), last - first)


class AttentionModel:
    """Passage encoder, gated attention and output layer; weights are plain arrays."""

    def __init__(self, size: int, hidden: int = 16, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.standard_normal(shape) / np.sqrt(shape[0])
        self.mean, self.scale, self.size = np.zeros(size), np.ones(size), size
        self.w = {"words": np.zeros((1 << BUCKET_BITS, WORD_SIZE)), "encode": draw(size + WORD_SIZE + 1, hidden), "look": draw(hidden, 8), "gate": draw(hidden, 8), "weigh": draw(8, 1), "out": draw(hidden + 1, 1)}

    def forward(self, part: Passages, bags: int) -> dict[str, np.ndarray]:
        """``part.text`` numbers the document of each passage, in order, each having at least one."""
        w, bag, full = self.w, part.text, np.flatnonzero(part.size)
        said = np.zeros((len(bag), WORD_SIZE))
        if len(full):
            vectors = w["words"][part.words[:, 0]] + w["words"][part.words[:, 1]]
            said[full] = np.add.reduceat(vectors, (np.cumsum(part.size) - part.size)[full]) / np.sqrt(part.size[full])[:, None]
        z = {"x": np.c_[np.clip((part.features - self.mean) / self.scale, -8, 8), said, np.ones(len(bag))]}
        z["h"] = np.tanh(z["x"] @ w["encode"])
        z["look"], z["gate"] = np.tanh(z["h"] @ w["look"]), 1 / (1 + np.exp(-z["h"] @ w["gate"]))
        logit = ((z["look"] * z["gate"]) @ w["weigh"])[:, 0]
        starts = np.searchsorted(bag, np.arange(bags))
        weight = np.exp(logit - np.maximum.reduceat(logit, starts)[bag])
        z["a"] = weight / np.add.reduceat(weight, starts)[bag]
        z["bag"] = np.c_[np.add.reduceat(z["a"][:, None] * z["h"], starts), np.ones(bags)]
        z["p"] = 1 / (1 + np.exp(-np.clip(z["bag"] @ w["out"], -30, 30)[:, 0]))
        return z

    def gradients(self, z: dict[str, np.ndarray], part: Passages, y: np.ndarray) -> dict[str, np.ndarray]:
        w, bag, error = self.w, part.text, ((z["p"] - y) / len(y))[:, None]
        to_bag = (error @ w["out"].T)[:, :-1][bag]
        pull = (to_bag * z["h"]).sum(1)
        mean_pull = np.bincount(bag, z["a"] * pull, len(y))[bag]
        to_logit = (z["a"] * (pull - mean_pull))[:, None]
        to_both = to_logit @ w["weigh"].T
        to_look = to_both * z["gate"] * (1 - z["look"] ** 2)
        to_gate = to_both * z["look"] * z["gate"] * (1 - z["gate"])
        to_h = z["a"][:, None] * to_bag + to_look @ w["look"].T + to_gate @ w["gate"].T
        to_input = to_h * (1 - z["h"] ** 2)
        to_word = np.repeat(to_input @ w["encode"][self.size : -1].T / np.sqrt(np.maximum(part.size, 1))[:, None], part.size, axis=0)
        by_bucket = [np.bincount(part.words.ravel(), np.repeat(column, 2), 1 << BUCKET_BITS) for column in to_word.T]
        return {
            "words": np.stack(by_bucket, 1), "encode": z["x"].T @ to_input, "look": z["h"].T @ to_look, "gate": z["h"].T @ to_gate,
            "weigh": (z["look"] * z["gate"]).T @ to_logit, "out": z["bag"].T @ error,
        }

    def fit(self, docs: list[Passages], y: np.ndarray, steps: int = 600, batch: int = 256, rate: float = 0.02) -> AttentionModel:
        """Learn from documents in random batches. Half of each batch is shown without its words, so that neither side is neglected."""
        features = np.concatenate([d.features for d in docs])
        self.mean, self.scale = features.mean(0), features.std(0) + 1e-3
        first, second = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        rng = np.random.default_rng(5)
        for step in range(1, steps + 1):
            chosen = rng.permutation(len(docs))[:batch]
            part = joined([docs[i] if k % 2 else docs[i]._replace(size=docs[i].size * 0, words=docs[i].words[:0]) for k, i in enumerate(chosen)])
            grads = self.gradients(self.forward(part, len(chosen)), part, y[chosen])
            slower = rate * (1 - 0.9 * step / steps)
            for k, g in grads.items():
                g = g + 1e-4 * self.w[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                self.w[k] -= slower * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        return self


def joined(docs: list[Passages]) -> Passages:
    """Passages of several documents, numbered from 0."""
    text = np.repeat(np.arange(len(docs)), [len(d.size) for d in docs])
    return Passages(text, *(np.concatenate(x) for x in list(zip(*docs, strict=True))[1:]))


def spread(text: np.ndarray, most: int) -> np.ndarray:
    """Mark at most ``most`` passages of each text, evenly spread over it."""
    count = np.bincount(text)[text]
    within = np.arange(len(text)) - np.searchsorted(text, text)
    return within * most // count != (within - 1) * most // count


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    sample_docs: int = 4000, sample_passages: int = 64,
) -> AttentionModel | None:
    """Fit on at most ``sample_docs`` labelled documents, chosen by the hash of their id; None without any.

    Of a document with more than ``sample_passages`` passages, that many are
    learned from, evenly spread over its text.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    known = known.groupBy(id_col).agg(F.max(label_col).alias("label"), F.min(label_col).alias("other")).where("label = other")
    known = known.where(F.col("label").isin(0, 1)).select(F.col(id_col).alias("id"), F.col("label").cast("double").alias("label"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(sample_docs))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")

    def measure(batches):
        for batch in batches:
            for first, last, found in _bags(batch.column("text")):
                kept = spread(found.text, sample_passages)
                words = found.words[np.repeat(kept, found.size)].ravel()
                text, features, size = found.text[kept], found.features[kept].ravel(), found.size[kept]
                cut = np.searchsorted(text, np.arange(last - first + 1))
                word_cut = np.r_[0, np.cumsum(size)][cut] * 2
                lists = [
                    pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values, kind))
                    for at, values, kind in ((cut * N_FEATURES, features, pa.float64()), (cut, size, pa.int32()), (word_cut, words, pa.int16()))
                ]
                columns = [batch.column("id")[first:last], batch.column("label")[first:last], *lists]
                yield pa.RecordBatch.from_arrays(columns, ["id", "label", "features", "lengths", "words"])

    kind = dict(rows.dtypes)["id"]
    found = rows.mapInArrow(measure, f"id {kind}, label double, features array<double>, lengths array<int>, words array<smallint>")
    found = found.dropDuplicates(["id"]).toPandas().sort_values("id")
    if not len(found):
        return None
    bags = [
        Passages(np.zeros(len(r.lengths), int), np.asarray(r.features).reshape(-1, N_FEATURES), np.asarray(r.lengths, int), np.asarray(r.words, np.int16).reshape(-1, 2))
        for r in found.itertuples(index=False)
    ]
    return AttentionModel(N_FEATURES).fit(bags, found["label"].to_numpy())


def quality(text: Column, model: AttentionModel | None) -> Column:
    """Score of a text column between 0 and 1; 0.5 throughout if there was nothing to learn from."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if model is None:
            return pa.array(np.full(len(texts), 0.5))
        scores = [model.forward(x, last - first)["p"] for first, last, x in _bags(texts)]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.7) -> DataFrame:
    """Quality score of every document, learned from labelled documents that are not held out.

    Returns id, ``held_out``, ``score`` and ``predicted`` (1 from ``least``
    on), one row per input row. Null and empty texts are scored as texts
    without words. Labels that contradict each other or are null are not
    used. Other columns are ignored.
    """
    model = fit_quality(docs, labels.where(~held_out(id_col)), id_col, text_col)
    found = docs.select(F.col(id_col), held_out(id_col).alias("held_out"), quality(F.col(text_col), model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= least).cast("int"))
