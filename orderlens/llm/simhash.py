"""Near-duplicate documents by SimHash fingerprints, joined through a binary trie."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.grouping import connected_components, merge_links, whole_groups
from orderlens.session import broadcast_if_small, materialize

SEED = 42
HASHES_AT_ONCE = 1 << 16
#: Rows of one trie node pair that a task compares; larger ones are split into pairs of their children.
NODE_ROWS = 50_000
#: Levels that one split goes down.
SPLIT_BITS = 5


def fingerprint(text: bytes | None, width: int) -> int:
    """SimHash of the word shingles of a UTF-8 text: a bit is set if over half the hashes set it."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    total = len(words) - width + 1
    if total < 1:
        shingles, total = iter([b" ".join(words)]), 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, total)
    counts = np.zeros(64, np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        part = hashes[start : start + HASHES_AT_ONCE]
        bits = np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(0, dtype=np.int32)
    return int(np.packbits(counts * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, width: int = 3) -> Column:
    """Column of 64-bit fingerprints (as a signed long) of a text column; null counts as empty."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t, width) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return of(text)


def _node_pairs(bits: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
    """Root node pairs as rows of (left start, left end, right start, right end, differing bits).

    ``bits`` is sorted within each pair of ``left`` and ``right`` prefixes.
    """
    new = np.r_[True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])]
    start = np.flatnonzero(new)
    end = np.r_[start[1:], len(bits)]
    own_left = np.r_[0, np.cumsum((bits >> np.uint64(64 - depth)) == left)]
    middle = start + own_left[end] - own_left[start]
    one = left[start] == right[start]
    differ = np.bitwise_count(left[start] ^ right[start]).astype(np.int64)
    return np.stack([start, np.where(one, end, middle), np.where(one, start, middle), end, differ], 1)


def trie_links(
    bits: np.ndarray, roots: np.ndarray, depth: int, max_bits: int, at_once: int = 1 << 20
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of fingerprints at most ``max_bits`` apart under the given pairs of trie nodes.

    A node is a range of the sorted fingerprints that share a prefix. Both
    nodes of a pair are descended together, one bit at a time; a pair whose
    prefixes differ in more bits than allowed is dropped with everything
    below it, and a pair of single fingerprints is settled at once.
    """
    waiting = [(depth, roots)]
    while waiting:
        depth, pairs = waiting.pop()
        if len(pairs) > at_once:
            waiting += [(depth, pairs[:at_once]), (depth, pairs[at_once:])]
            continue
        single = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
        a, b = pairs[single, 0], pairs[single, 2]
        near = np.bitwise_count(bits[a] ^ bits[b]) <= max_bits
        if (near & (a != b)).any():
            yield a[near & (a != b)], b[near & (a != b)]
        pairs = pairs[~single]
        if not len(pairs) or depth == 64:
            continue
        ones = np.r_[0, np.cumsum((bits >> np.uint64(63 - depth)) & np.uint64(1)).astype(np.int64)]
        a0, a2, b0, b2, differ = pairs.T
        a1, b1 = a2 - (ones[a2] - ones[a0]), b2 - (ones[b2] - ones[b0])
        crossed = a0 != b0
        below = np.concatenate(
            [
                np.stack([a0, a1, b0, b1, differ], 1),
                np.stack([a1, a2, b1, b2, differ], 1),
                np.stack([a0, a1, b1, b2, differ + 1], 1),
                np.stack([a1, a2, b0, b1, differ + 1], 1)[crossed],
            ]
        )
        keep = (below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (below[:, 4] <= max_bits)
        waiting.append((depth + 1, below[keep]))


def _split(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Replace each row's node pair by the pairs of child nodes that can still hold near fingerprints."""
    masks = F.array(*(F.lit(m).cast("long") for m in range(1 << SPLIT_BITS) if m.bit_count() <= max_bits))
    below = F.expr(f"shiftrightunsigned(bits, 64 - depth - {SPLIT_BITS})")
    own_left = F.expr("shiftrightunsigned(bits, 64 - depth) = `left`")
    other = F.when(own_left, F.col("right")).otherwise(F.col("left"))
    partner = F.shiftleft(other, SPLIT_BITS).bitwiseOR(
        F.col("below").bitwiseAND(F.lit((1 << SPLIT_BITS) - 1)).bitwiseXOR(F.col("mask"))
    )
    split = (
        nodes.withColumn("below", below)
        .withColumn("mask", F.explode(masks))
        .withColumn("partner", partner)
        .where(F.bit_count(F.col("below").bitwiseXOR(F.col("partner"))) <= max_bits)
    )
    as_left = F.when(F.col("left") == F.col("right"), F.col("below") <= F.col("partner")).otherwise(own_left)
    return split.select(
        "band",
        (F.col("depth") + SPLIT_BITS).alias("depth"),
        F.when(as_left, F.col("below")).otherwise(F.col("partner")).alias("left"),
        F.when(as_left, F.col("partner")).otherwise(F.col("below")).alias("right"),
        "bits",
    )


def near_fingerprints(prints: DataFrame, max_bits: int = 2, node_rows: int = NODE_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at most ``max_bits`` bits apart.

    ``prints`` has one column ``bits`` of distinct 64-bit values. Two values
    that differ in at most k bits agree on one of k + 1 bands of bits. For
    each band the fingerprints are rotated so that the band leads, and the
    tries below equal leading bands are joined with themselves. Node pairs
    with more than ``node_rows`` rows are first split into pairs of their
    children by Spark. Each task returns for a value one link towards the
    smallest value of its group, not all pairs, so links grow with the rows.
    """
    bands = max_bits + 1
    size = 64 // bands
    starts = [size * i for i in range(bands)]
    turned = F.array(
        *(
            F.struct(
                F.lit(i).alias("band"),
                F.shiftleft("bits", s).bitwiseOR(F.shiftrightunsigned("bits", 64 - s) if s else F.lit(0)).alias("bits"),
            )
            for i, s in enumerate(starts)
        )
    )
    lead = F.shiftrightunsigned("bits", 64 - size)
    nodes = prints.select(F.inline(turned)).select(
        "band", F.lit(size).alias("depth"), lead.alias("left"), lead.alias("right"), "bits"
    )
    key = ["band", "depth", "left", "right"]
    ready = []
    while True:
        large = nodes.groupBy(*key).count().where(F.col("count") > node_rows).drop("count")
        large = materialize(large, "large-nodes")
        if large.isEmpty():
            ready.append(nodes)
            break
        large = broadcast_if_small(large)
        ready.append(nodes.join(large, key, "left_anti"))
        nodes = materialize(_split(nodes.join(large, key, "left_semi"), max_bits), "nodes")

    def link(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, key, 4 * node_rows):
            for (band, depth), rows in frame.groupby(["band", "depth"]):
                bits, left, right = (rows[c].to_numpy().view(np.uint64) for c in ("bits", "left", "right"))
                order = np.lexsort((bits, right, left))
                bits, left, right = bits[order], left[order], right[order]
                parent = np.arange(len(bits))
                for a, b in trie_links(bits, _node_pairs(bits, left, right, int(depth)), int(depth), max_bits):
                    parent = merge_links(parent, a, b)
                back = np.uint64(starts[band])
                own = (bits >> back) | (bits << (np.uint64(64) - back)) if band else bits
                far = parent != np.arange(len(bits))
                yield pd.DataFrame({"a": own[far].view(np.int64), "b": own[parent[far]].view(np.int64)})

    links = None
    for part in ready:
        found = part.repartition(*key).sortWithinPartitions(*key).mapInPandas(link, "a bigint, b bigint")
        links = found if links is None else links.unionByName(found)
    return links


def _grouped(docs: DataFrame, id_col: str, text_col: str, width: int, max_bits: int) -> DataFrame:
    """Id, content hash and fingerprint of each row, with the fingerprint that stands for its group."""
    prints = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text_col).alias("content"),
            fingerprints(F.col(text_col), width).alias("bits"),
        ),
        "fingerprints",
    )
    values = materialize(prints.select("bits").distinct(), "distinct-fingerprints")
    roots = connected_components(near_fingerprints(values, max_bits))
    return prints.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "root", F.coalesce("root", "bits")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, max_bits: int = 2
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id of the group. Words are runs of
    characters other than ASCII white space, with A-Z lower-cased; a text of
    fewer than ``width`` words is one shingle, and a text without words (null
    included) has fingerprint zero, which links like any other. Repeated ids
    keep their rows; a null id gets its group's smallest id, or null if the
    group has none. Other columns of ``docs`` are ignored.
    """
    rows = _grouped(docs, id_col, text_col, width, max_bits)
    groups = rows.groupBy("root").agg(F.min("id").alias("component_id"))
    return rows.join(groups, "root").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep one row of each group of :func:`near_duplicates`, with all its columns.

    The row with the smallest id stays, rows without an id coming last; of
    several texts under that id one stays, and of rows that repeat both id
    and text one stays.
    """
    rows = materialize(_grouped(docs, id_col, text_col, width, max_bits), "grouped")
    first = rows.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "content")).alias("first"))
    first = materialize(first.select("first.id", "first.content"), "first-of-group")
    content = F.xxhash64(text_col)
    kept = docs.join(first, docs[id_col].eqNullSafe(first["id"]) & (content == first["content"]), "left_semi")
    repeated = rows.groupBy("id", "content").count().where("count > 1").drop("count")
    repeated = materialize(repeated.join(first, repeated["id"].eqNullSafe(first["id"]) & (repeated["content"] == first["content"]), "left_semi"), "repeated")
    if repeated.isEmpty():
        return kept
    again = docs[id_col].eqNullSafe(repeated["id"]) & (content == repeated["content"])
    return kept.join(repeated, again, "left_anti").unionByName(
        kept.join(repeated, again, "left_semi").dropDuplicates([id_col, text_col])
    )
