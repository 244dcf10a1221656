"""How the sources of each language differ in the words they use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.words import chunks
from orderlens.session import materialize

#: Bytes of text whose terms are sorted at once; a longer text is taken alone.
SORTED_BYTES = 1 << 22
#: Kept terms and sources of one block of the pairwise comparison.
BLOCK_TERMS, BLOCK_SOURCES = 4096, 256
#: Share of a term is (count + SMOOTHING) of (total + SMOOTHING a kept term), in units of one billionth.
SMOOTHING, UNITS = 5, 1_000_000_000

_COUNTS = "lang string, source string, term string, n long, docs long"
_in_term = np.zeros(256, bool)
_in_term[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32


def _terms(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of letters and non-ASCII characters; none crosses two texts."""
    inside = np.r_[False, _in_term[raw], False]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(raw))]
    edge = np.unique(edge[inside[edge] & inside[edge + 1]])
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = np.sort(np.r_[turns[::2], edge]), np.sort(np.r_[turns[1::2], edge])
    return start, end - start


def _bytes_at(raw: np.ndarray, start: np.ndarray, size: np.ndarray, width: int) -> np.ndarray:
    """Matrix of the bytes of each term, filled up with zeros to ``width``."""
    place = np.arange(width)
    found = raw[np.minimum(start[:, None] + place, len(raw) - 1)]
    found[place >= size[:, None]] = 0
    return found


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """Stable order by several unsigned keys, least significant key first, 16 bits at a time."""
    order = np.arange(len(keys[0]))
    for key in keys:
        for shift in range(0, key.dtype.itemsize * 8, 16):
            digit = (key >> key.dtype.type(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(order: np.ndarray, keys: list[np.ndarray], doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First row, length and number of documents of each run of equal keys; rows of a run stand in document order."""
    new = np.ones(len(order), bool)
    new[1:] = False
    for key in keys:
        ranked = key[order]
        new[1:] |= ranked[1:] != ranked[:-1]
    ranked = doc[order]
    new_doc = new.copy()
    new_doc[1:] |= ranked[1:] != ranked[:-1]
    begin = np.flatnonzero(new)
    return order[begin], np.diff(np.r_[begin, len(order)]), np.add.reduceat(new_doc, begin, dtype=np.int64)


def count_terms(raw: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """Occurrences and documents of each term in each group of texts: groups, terms, both counts.

    Terms are packed by length. Those of up to 8 and 16 bytes become one and
    two 64-bit words, which are radix-sorted with the group. Longer ones are
    sorted as bytes, in buckets of doubling length, so that one very long term
    does not widen the rest.
    """
    start, size = _terms(raw, offsets)
    doc = np.searchsorted(offsets, start, "right") - 1
    low, own = _lower[raw], group[doc].astype(np.uint32)
    width, floor = 8, 0
    while floor < size.max(initial=0):
        at = np.flatnonzero((size > floor) & (size <= width))
        if len(at):
            packed = _bytes_at(low, start[at], size[at], width)
            if width <= 16:
                keys = [own[at], *(np.ascontiguousarray(packed[:, k : k + 8]).view(np.uint64)[:, 0] for k in range(0, width, 8))]
                order = radix_order(keys[::-1])
            else:
                keys = [own[at], packed.view(f"S{width}")[:, 0]]
                order = np.argsort(keys[1], kind="stable")
                order = order[np.argsort(keys[0][order], kind="stable")]
            first, n, docs = _runs(order, keys, doc[at])
            length = size[at][first]
            ends = np.r_[0, np.cumsum(length)]
            flat = packed[first][np.arange(width) < length[:, None]]
            terms = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(flat)])
            yield own[at][first], terms.cast(pa.string()), n, docs
        width, floor = 2 * width, width


def term_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each term per language and source.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z
    lower-cased. Null columns read as empty text. Every language and source
    that occurs has a row with an empty term and zero counts, also without
    terms. Rows are counted in each task before they are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, source = (c.dictionary_encode() for c in batch.columns[1:])
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            names, group = np.unique(group, return_inverse=True)
            langs, sources = (pa.array(x) for x in np.divmod(names, max(1, len(source.dictionary))))

            def rows(at, terms, n, docs):
                return pa.RecordBatch.from_arrays(
                    [pc.take(lang.dictionary, langs.take(at)), pc.take(source.dictionary, sources.take(at)), terms,
                     pa.array(n, pa.int64()), pa.array(docs, pa.int64())],
                    ["lang", "source", "term", "n", "docs"],
                )

            none = np.zeros(len(names), np.int64)
            yield rows(pa.array(np.arange(len(names))), pa.array([""] * len(names), pa.string()), none, none)
            for first, last, raw, offsets in chunks(batch.column(0), SORTED_BYTES):
                for own, terms, n, held in count_terms(raw, offsets, group[first:last]):
                    yield rows(pa.array(own.astype(np.int64)), terms, n, held)

    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(k) for c, k in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))]
    found = docs.select(*columns).mapInArrow(count, _COUNTS)
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: str, total: str) -> Column:
    """Smoothed share of a term in whole units, rounded down plus 1; 0 without kept terms.

    The product is a decimal, so it is exact for any number of occurrences.
    """
    above = f"CAST({count} + {SMOOTHING} AS DECIMAL(20, 0)) * {UNITS}"
    below = f"CAST({total} + {SMOOTHING} * terms AS DECIMAL(20, 0))"
    return F.expr(f"CASE WHEN terms = 0 THEN 0L ELSE 1L + {above} div {below} END")


def kept_terms(counts: DataFrame, least_docs: int) -> DataFrame:
    """Counts of the terms that at least ``least_docs`` documents of their language hold, with the language's count ``n_lang``.

    Rows with an empty term, one for each source, are kept too.
    """
    everywhere = Window.partitionBy("lang", "term")
    counts = counts.withColumns({"n_lang": F.sum("n").over(everywhere), "docs_lang": F.sum("docs").over(everywhere)})
    return counts.where((F.col("docs_lang") >= least_docs) | (F.col("term") == "")).drop("docs", "docs_lang")


def _compare_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Summed differences between the sources of one block over its terms.

    Rows with an empty term give each source's share of a term that it lacks.
    """
    lacking = rows["term"].to_numpy() == ""
    sources = rows[lacking].sort_values("source", ignore_index=True)
    held = rows[~lacking]
    codes, names = pd.factorize(held["term"])
    base = sources["share"].to_numpy()
    shares = np.tile(base, (len(names), 1))
    shares[codes, np.searchsorted(sources["source"].to_numpy(), held["source"].to_numpy())] = held["share"].to_numpy()
    low, high, bucket = (rows[c].iloc[0] for c in ("low", "high", "bucket"))
    tile = sources["tile"].to_numpy()
    left, right = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
    # Terms that no source of this block holds count in one bucket only, through their number.
    unseen = (sources["terms"].iloc[0] if bucket == 0 else 0) - len(names)
    name, found = sources["source"].to_numpy(), []
    for a in left:
        value = np.abs(shares[:, right] - shares[:, a : a + 1]).sum(0) + unseen * np.abs(base[right] - base[a])
        found.append(pd.DataFrame({"source": name[a], "item": name[right], "value": value}))
    found = pd.concat(found) if found else pd.DataFrame({"source": [], "item": [], "value": []})
    if low != high:
        found = pd.concat([found, found.rename(columns={"source": "item", "item": "source"})])
    found.insert(0, "lang", rows["lang"].iloc[0])
    return found[found["source"] != found["item"]]


def source_distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed differences of all term shares between any two sources of a language.

    Sources and terms are dealt into blocks of bounded size, and each block is
    one dense matrix. Only sums of a block are shuffled, not terms of a pair.
    """
    tiles = F.ceil(F.col("sources") / BLOCK_SOURCES).cast("int")
    buckets = F.greatest(F.lit(1), F.ceil(F.col("terms") / BLOCK_TERMS)).cast("int")
    groups = groups.withColumns({"tiles": tiles, "buckets": buckets}).withColumn("tile", F.expr("pmod(hash(source), tiles)"))
    held = kept.where("term <> ''").join(groups, ["lang", "source"]).withColumn("share", _share("n", "total"))
    held = held.withColumn("bucket", F.expr("pmod(hash(term), buckets)"))
    lacking = groups.withColumns({"term": F.lit(""), "share": _share("0", "total"), "bucket": F.explode(F.expr("sequence(0, buckets - 1)"))})
    columns = ["lang", "source", "term", "share", "terms", "tile", "tiles", "bucket"]
    rows = held.select(columns).unionByName(lacking.select(columns)).withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
    rows = rows.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}).drop("tiles", "other")
    parts = rows.groupBy("lang", "low", "high", "bucket").applyInPandas(_compare_block, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", least_docs: int = 30, top: int = 50
) -> DataFrame:
    """How far the sources of each language are apart, and which terms mark each source.

    Only terms held by at least ``least_docs`` documents of a language count.
    A source's share of a term is smoothed and in billionths, so all values
    are exact integers. ``part`` is ``pair`` with each other source of the
    language as ``item`` and the summed difference of their shares, or
    ``term`` with the ``top`` terms that the source uses more than its
    language does and the difference from the language's share. ``rank``
    counts from 1 by falling value, ties by item.

    Null texts, languages and sources read as empty text. A source that is
    alone in its language has no pairs; without kept terms all pairs are 0.
    """
    kept = materialize(kept_terms(materialize(term_counts(docs, text_col, lang_col, source_col), "term-counts"), least_docs), "kept-terms")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang").agg(
        F.sum("n").alias("lang_total"), F.count_distinct("source").alias("sources"), F.count_distinct(F.nullif("term", F.lit(""))).alias("terms")
    )
    groups = materialize(totals.join(langs, "lang"), "source-totals")
    marks = kept.where("term <> ''").join(groups, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (_share("n", "total") - _share("n_lang", "lang_total")).alias("value")
    )
    pairs = source_distances(kept, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marks = marks.where("value > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(marks)
