"""Helpers for grouped work in tasks and for linking records into components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import materialize


def content_sample(table: DataFrame, column: str, rows: int) -> DataFrame:
    """About ``rows`` distinct non-null values of a text column, chosen by their hash, twice as many at most.

    The choice depends on nothing but the values and the number of rows, and
    copies are dropped in each task, so little is moved however large the table is.
    """
    share = int((1 << 30) * min(1.0, rows / max(1, table.count())))
    found = table.where(F.col(column).isNotNull()).select(F.col(column).alias("text"), F.xxhash64(column).alias("h"))
    return found.where(F.pmod("h", F.lit(1 << 30)) < share).dropDuplicates(["h"]).limit(2 * rows)


def whole_groups(
    frames: Iterable[pd.DataFrame], keys: list[str], rows: int
) -> Iterator[pd.DataFrame]:
    """Cut a key-sorted stream of frames into frames of about ``rows`` rows that hold whole groups."""
    held: list[pd.DataFrame] = []
    size = 0
    for frame in frames:
        held.append(frame)
        size += len(frame)
        if size < rows:
            continue
        table = pd.concat(held, ignore_index=True)
        last = np.ones(len(table), dtype=bool)
        for key in keys:
            last &= table[key].to_numpy() == table[key].iloc[-1]
        if not last.all():
            yield table[~last].reset_index(drop=True)
            table = table[last]
        held, size = [table], len(table)
    if size:
        yield pd.concat(held, ignore_index=True)


def merge_links(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Fold links between positions into ``parent``, which maps each position to its group's first."""
    while True:
        a, b = parent[left], parent[right]
        apart = a != b
        if not apart.any():
            return parent
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, up := parent[parent]):
            parent = up


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest member of each connected group.

    ``links`` has two 64-bit columns ``a`` and ``b``; the result has one row
    ``(node, root)`` for every linked node that is not itself the smallest
    of its group. Alternates two rewiring steps (larger neighbours to the
    smallest neighbour, then smaller ones) until each group is a star, which
    takes a number of rounds logarithmic in the longest chain. Minima are
    combined before the shuffle, so a node with very many links costs each
    task one row, and each round is written to the shared folder.
    """
    pairs = links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    pairs = materialize(pairs.distinct(), "links")
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state[0] == 0 or state == seen:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        wide = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = wide.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = near.unionByName(low.select("a", F.col("low").alias("b")))
        pairs = materialize(stars.distinct(), "links")
