"""Near-duplicate vectors by spherical-cap filters.

Filters are directions on the sphere; a vector passes a filter if it lies in
the cap around it. Two close vectors almost surely share a cap, two far ones
rarely do, so only vectors that share a cap are compared. The directions form
a product code: the rotated vector is cut into blocks with a small random
codebook each, and every combination of one code word per block is a filter.
The passed combinations are listed from the blocks' inner products alone.
Caps shrink as the table grows, so that each holds about as many vectors and
each vector is compared with about as many others whatever the table's size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.grouping import connected_components, merge_links, whole_groups
from orderlens.session import broadcast_if_small, materialize, scalar

#: Vectors of one filter that are compared in one go; larger groups are cut into blocks and paired.
BLOCK_ROWS = 2000
#: Caps that each vector is in at least, and vectors of the largest label that a cap holds on average.
LEAST_CAPS = 16
CAP_ROWS = 12


class CapFilters:
    """About ``count`` filters for vectors of one dimension, the same in every process for the same settings."""

    def __init__(self, dimension: int, count: int, seed: int = 7) -> None:
        rng = np.random.default_rng([seed, dimension])
        self.turn = np.linalg.qr(rng.standard_normal((dimension, dimension)))[0]
        self.half = (dimension + 1) // 2
        self.words = max(LEAST_CAPS, round(count**0.5))
        books = [rng.standard_normal((self.words, max(1, n))) for n in (self.half, dimension - self.half)]
        self.books = [b / np.linalg.norm(b, axis=1, keepdims=True) for b in books]
        trial = rng.standard_normal((500, dimension))
        a, b = self.scores(trial / np.linalg.norm(trial, axis=1, keepdims=True))
        a, b = -np.sort(-a, axis=1), -np.sort(-b, axis=1)
        best = [a[:, i] + b[:, j] for i in range(self.words) for j in range(min(self.words, 8 * LEAST_CAPS // (i + 1)))]
        self.least = float(-np.partition(-np.concatenate(best), LEAST_CAPS * len(trial))[LEAST_CAPS * len(trial)])

    def scores(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turned = unit @ self.turn
        second = turned[:, self.half :] if turned.shape[1] > self.half else np.zeros((len(unit), 1))
        return turned[:, : self.half] @ self.books[0].T, second @ self.books[1].T

    def passed(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and filter number of every filter that each unit vector passes, by row and filter.

        With the code words of each block in order of their inner products,
        the filters passed are a staircase, of which only the steps are
        visited. A vector in fewer than ``LEAST_CAPS`` caps goes to that many
        nearest ones, so that vectors in thinly covered places are found as
        surely.
        """
        a, b = self.scores(unit)
        first, second = np.argsort(-a, axis=1), np.argsort(-b, axis=1)
        a, b = np.take_along_axis(a, first, 1), np.take_along_axis(b, second, 1)
        found, reach = [], self.words
        for j in range(self.words):
            row, i = np.nonzero(a[:, :reach] + b[:, j : j + 1] >= self.least)
            if not len(row):
                break
            reach = int(i.max()) + 1
            found.append((row, i, np.full(len(row), j)))
        row, i, j = (np.concatenate(x) for x in zip(*found, strict=True)) if found else np.zeros((3, 0), int)
        few = np.flatnonzero(np.bincount(row, minlength=len(unit)) < LEAST_CAPS)
        if len(few):
            # The nearest filters are among those with fewer than LEAST_CAPS others at least as near in both blocks.
            near = np.array([(x, y) for x in range(LEAST_CAPS) for y in range(LEAST_CAPS // (x + 1))])
            total = a[few][:, near[:, 0]] + b[few][:, near[:, 1]]
            nearest = near[np.argsort(-total, axis=1, kind="stable")[:, :LEAST_CAPS]]
            kept = ~np.isin(row, few)
            row, i, j = np.r_[row[kept], np.repeat(few, LEAST_CAPS)], np.r_[i[kept], nearest[:, :, 0].ravel()], np.r_[j[kept], nearest[:, :, 1].ravel()]
        cap = first[row, i] * self.words + second[row, j]
        order = np.lexsort((cap, row))
        return row[order], cap[order]


@lru_cache(maxsize=8)
def cap_filters(dimension: int, count: int) -> CapFilters:
    return CapFilters(dimension, count)


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_vectors(
    vectors: DataFrame, least: float = 0.93, cap_rows: int = CAP_ROWS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compare distinct vectors that share a label and a cap.

    ``vectors`` has ``node`` (unique), ``label``, ``vector`` and ``copies``.
    Returns partial results ``(node, links, root)``: the copies newly linked
    to a vector within one cap, and the smallest node it hangs together with
    there. A pair that shares several caps is counted in the first only.
    """
    largest = scalar(vectors.groupBy("label").count().agg(F.max("count"))) or 0
    filters = max(LEAST_CAPS**2, LEAST_CAPS * largest // cap_rows)

    def place(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for dimension, rows in frame.groupby(frame["vector"].map(len)):
                for start in range(0, len(rows), 500):
                    part = rows.iloc[start : start + 500]
                    row, cap = cap_filters(int(dimension), filters).passed(_unit(part["vector"]))
                    caps = np.split(cap, np.flatnonzero(np.diff(row)) + 1)
                    yield pd.DataFrame(
                        {
                            "size": int(dimension), "label": part["label"].to_numpy()[row], "cap": cap,
                            "node": part["node"].to_numpy()[row], "copies": part["copies"].to_numpy()[row],
                            "vector": part["vector"].to_numpy()[row], "caps": [caps[r] for r in row],
                        }
                    )

    kind = dict(vectors.dtypes)["vector"]
    schema = f"size int, label {dict(vectors.dtypes)['label']}, cap int, node bigint, copies bigint, vector {kind}, caps array<int>"
    placed = vectors.select("node", "label", "vector", "copies").mapInPandas(place, schema)
    group = ["size", "label", "cap"]
    large = placed.groupBy(*group).count().where(F.col("count") > block_rows)
    large = broadcast_if_small(materialize(large.withColumn("blocks", F.ceil(F.col("count") / block_rows).cast("int")).drop("count"), "large-caps"))
    blocked = placed.join(large, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    blocked = blocked.withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    blocked = blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    blocked = blocked.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    key = [*group, "low", "high"]

    def compare(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, key, 2 * block_rows):
            for _, rows in frame.groupby("size", sort=False):
                yield from compare_caps(rows)

    def compare_caps(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        unit, all_caps = _unit(rows["vector"]), rows["caps"].to_numpy()
        all_copies, all_nodes, own = (rows[c].to_numpy() for c in ("copies", "node", "own"))
        columns = [rows[c].to_numpy() for c in key]
        new = np.zeros(len(rows), bool)
        new[0] = True
        for column in columns:
            new[1:] |= column[1:] != column[:-1]
        edges = np.r_[np.flatnonzero(new), len(rows)]
        for start, end in zip(edges, edges[1:], strict=False):
            if end - start > 1:
                cap, low, high = (c[start] for c in columns[2:])
                near = unit[start:end] @ unit[start:end].T >= least
                np.fill_diagonal(near, False)
                if low != high:
                    near &= own[start:end, None] != own[start:end]
                if not near.any():
                    continue
                linked = np.flatnonzero(near.any(1))
                copies, node = all_copies[start:end], all_nodes[start:end]
                near, copies, node = near[np.ix_(linked, linked)], copies[linked], node[linked]
                before = [caps[caps < cap] for caps in all_caps[start:end][linked]]
                known, column = np.unique(np.concatenate(before), return_inverse=True)
                if len(known):
                    passes = np.zeros((len(linked), len(known)), np.float32)
                    passes[np.repeat(np.arange(len(linked)), [len(b) for b in before]), column] = 1
                    near &= passes @ passes.T == 0
                a, b = np.nonzero(near)
                order = np.argsort(node)
                rank = np.empty_like(order)
                rank[order] = np.arange(len(order))
                root = merge_links(np.arange(len(node)), rank[a], rank[b])
                links = near @ copies
                yield pd.DataFrame({"node": node, "links": links, "root": node[order][root[rank]]})[links > 0]

    held = blocked.select(*key, "own", "node", "copies", "vector", "caps")
    return held.repartition(*key).sortWithinPartitions(*key).mapInPandas(compare, "node bigint, links bigint, root bigint")


def near_duplicate_vectors(
    table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least: float = 0.93, **options
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least``.

    One row per input row: the id, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (the row has that
    id). Equal vectors are compared once and counted as often as they occur.
    Rows with a null label or id, and vectors that are null, empty, zero or
    hold a null or non-finite component, link with nothing; vectors of
    different lengths are never alike. Other columns are ignored.
    """
    rows = table.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("key", F.when(sound, F.sha2(F.concat_ws(",", "label", F.transform("vector", lambda x: F.when(x == 0, F.lit("0")).otherwise(x.cast("string")))), 256)))
    rows = materialize(rows, "vectors")
    classes = rows.where("key is not null").groupBy("key").agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
    )
    classes = materialize(classes.withColumn("node", F.xxhash64("key")), "distinct-vectors")
    found = materialize(near_vectors(classes.drop("key", "first"), least, **options), "near-vectors")
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = classes.select("key", "node", "first", "copies").join(links, "node", "left").join(roots, "node", "left")
    linked = linked.withColumn("root", F.coalesce("root", "node"))
    groups = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    named = linked.join(groups, "root").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    out = rows.select("id", "key").join(named, "key", "left")
    component = F.coalesce("component_id", "id")
    return out.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
