"""Language identification by cross-parsing against labelled text of each language.

A text is cut greedily into the longest phrases that occur in a language's
reference text. A text of that language needs few long phrases, any other
one many short ones. Suffix automata of the reference texts give the longest
matches in one pass over the characters.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import broadcast_if_small

UNKNOWN = "und"
#: Longest stretch parsed in one go; longer texts are parsed stretch by stretch, in full.
STRETCH = 2048
LETTERS_AT_ONCE = 2 << 20


def suffix_automaton(text: list[int], symbols: int) -> np.ndarray:
    """Transitions of the suffix automaton of ``text``: row = state, column = symbol, 0 = no such substring."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and symbol not in step[at]:
            step[at][symbol] = new
            at = link[at]
        if at < 0:
            continue
        old = step[at][symbol]
        if length[old] == length[at] + 1:
            link[new] = old
            continue
        copy = len(step)
        step.append(dict(step[old]))
        length.append(length[at] + 1)
        link.append(link[old])
        while at >= 0 and step[at].get(symbol) == old:
            step[at][symbol] = copy
            at = link[at]
        link[old] = link[new] = copy
    table = np.zeros((len(step), symbols), np.int32)
    for state, row in enumerate(step):
        for symbol, to in row.items():
            table[state, symbol] = to
    return table


def _letters(text: str) -> str:
    """Lower-cased letters, each run of anything else being one space."""
    return re.sub(r"[\W\d_]+", " ", text.lower())


@lru_cache(maxsize=1)
def _parser(model: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Symbol of each code point, and per language the parse step ``2 * next state + new phrase``.

    Symbol 0 stands for letters that no reference text has; they cost a phrase each.
    """
    alphabet = sorted(set("".join(text for _, text in model)) | {" "})
    symbol = np.zeros(0x110000 if max(alphabet) > "￿" else 0x10000, np.uint8 if len(alphabet) < 255 else np.uint16)
    for i, letter in enumerate(alphabet, 1):
        symbol[ord(letter)] = i
        if len(letter.upper()) == 1 and ord(letter.upper()) < len(symbol):
            symbol[ord(letter.upper())] = i
    steps = []
    for _, text in model:
        table = suffix_automaton(symbol[[ord(c) for c in text]].tolist(), len(alphabet) + 1)
        step = np.where(table > 0, 2 * table, 2 * table[0] + 1).astype(np.int32)
        step[0] |= 1
        steps.append(step.ravel())
    return symbol, steps


def phrase_bits(texts: list[str], model: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, np.ndarray]:
    """Cross-parsing entropy in bits a letter (row per text, column per language), and letters per text."""
    symbol, steps = _parser(model)
    width = int(symbol.max()) + 1
    space = symbol[32]
    points = np.frombuffer("".join(t + "\n" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(t) + 1 for t in texts])
    known = symbol[np.minimum(points, len(symbol) - 1)]
    other = (known == 0) & _not_letter()[points]
    known[other] = space
    blank = known == space
    keep = ~blank | np.r_[True, ~blank[:-1]]
    total = np.r_[0, np.cumsum(keep)]
    ends = total[np.cumsum(sizes)]
    length = np.diff(np.r_[0, ends])
    letters = np.add.reduceat(~blank, np.r_[0, np.cumsum(sizes)[:-1]]) if len(texts) else np.zeros(0, int)
    codes = np.r_[known[keep], np.zeros(1, known.dtype)].astype(np.int32)
    pieces = -(-length // STRETCH)
    owner = np.repeat(np.arange(len(texts)), pieces)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = (ends - length)[owner] + within * STRETCH
    size = np.minimum(STRETCH, ends[owner] - start)
    order = np.argsort(-size, kind="stable")
    owner, start, size = owner[order], start[order], size[order]
    active = np.searchsorted(-size, -np.arange(STRETCH), "left")
    bits = np.zeros((len(texts), len(steps)))
    state = [np.zeros(len(owner), np.int32) for _ in steps]
    phrases = [np.zeros(len(owner), np.int32) for _ in steps]
    for i in range(int(size.max(initial=0))):
        n = active[i]
        code = codes[start[:n] + i]
        for j, step in enumerate(steps):
            moved = step[state[j][:n] * width + code]
            phrases[j][:n] += moved & 1
            state[j][:n] = moved >> 1
    for j, (_, text) in enumerate(model):
        bits[:, j] = np.bincount(owner, phrases[j], len(texts)) * math.log2(len(text) + 1)
    return bits / np.maximum(letters, 1)[:, None], letters


@lru_cache(maxsize=1)
def _not_letter() -> np.ndarray:
    """Which code points are no letters."""
    return np.array([not chr(c).isalpha() for c in range(0x110000)])


def fit_references(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    sample_docs: int = 60, letters: int = 30_000,
) -> tuple[tuple[str, str], ...]:
    """Reference text of each language from at most ``sample_docs`` labelled documents, ``letters`` long.

    Documents are chosen by the hash of their id and each gives an equal
    share, so one long or odd document cannot fill a reference. The share
    starts at a place that another hash of the id chooses, so a header that
    many documents begin with cannot fill it either.
    """
    share = letters // sample_docs
    places = F.greatest(F.char_length(text_col) - 2 * share + 1, F.lit(1))
    start = (F.pmod(F.xxhash64(id_col, F.lit("place")), places) + 1).cast("int")
    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(lang_col).alias("lang"), F.substring(text_col, start, F.lit(2 * share)).alias("text"), F.xxhash64(id_col).alias("h")
    )
    sizes = docs.groupBy(F.col(lang_col).alias("lang")).agg((F.lit(16 * sample_docs) / F.count("*")).alias("share"))
    rows = rows.join(broadcast_if_small(sizes), "lang").where(F.pmod("h", F.lit(1 << 30)) / (1 << 30) < F.col("share")).drop("share")
    order = Window.partitionBy("lang").orderBy("h", "text")
    chosen = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample_docs)
    found: dict[str, str] = {}
    for row in chosen.orderBy("lang", "n").collect():
        found[row.lang] = (found.get(row.lang, "") + _letters(row.text)[:share] + " ")[:letters]
    return tuple(sorted((lang, text) for lang, text in found.items() if text.strip()))


def language(text: Column, model: tuple[tuple[str, str], ...]) -> Column:
    """Struct column ``(lang_pred, score)``.

    The score is the runner-up's share of the bits of the two best
    languages: 0.5 when both fit alike, towards 1 the clearer the choice. A
    text that is null or has no letter gets ``und`` and 0.
    """

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        rows = [t or "" for t in texts.to_pylist()]
        names, scores = [], []
        first = 0
        while first < len(rows):
            last, size = first, 0
            while last < len(rows) and (last == first or size + len(rows[last]) <= LETTERS_AT_ONCE):
                size += len(rows[last])
                last += 1
            if model:
                bits, letters = phrase_bits(rows[first:last], model)
                best = bits.argmin(1)
                low = np.sort(bits, 1)
                score = low[:, 1] / (low[:, 0] + low[:, 1]) if len(model) > 1 else np.ones(len(bits))
            else:
                letters, best, score = np.zeros(last - first), np.zeros(last - first, int), np.zeros(last - first)
            names += [model[b][0] if n else UNKNOWN for b, n in zip(best, letters, strict=True)]
            scores += np.where(letters > 0, score, 0.0).tolist()
            first = last
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    # So marked, it is not worked out a second time for a filter on the result.
    return predict.asNondeterministic()(text)


def held_out(id_col: str) -> Column:
    """A fixed quarter of ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predict_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out.

    Returns id, ``held_out``, ``lang_pred`` and ``score``, one row per input
    row. Null ids are not held out. Without any labelled text everything is
    ``und``. Other columns are ignored.
    """
    model = fit_references(docs.where(~held_out(id_col)), id_col, text_col, lang_col)
    found = docs.select(F.col(id_col), held_out(id_col).alias("held_out"), language(F.col(text_col), model).alias("found"))
    return found.select(id_col, "held_out", "found.*")


def keep_identified(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` with the language that each text is written in, in place of the one stated.

    Rows whose text has no language (null, empty or without a letter) are
    dropped. Without any labelled text to learn from, languages stay as stated.
    """
    model = fit_references(docs.where(~held_out(id_col)), id_col, text_col, lang_col)
    if not model:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    found = docs.withColumn("_found", language(F.col(text_col), model)["lang_pred"]).where(F.col("_found") != UNKNOWN)
    return found.withColumn(lang_col, F.col("_found")).drop("_found")
