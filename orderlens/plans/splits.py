"""Chronological splits of the modelling table.

Rows are ordered by purchase time with the order id as a unique tie-break.
Positions come from range buckets (:mod:`orderlens.operators.ordered`), so
no stage funnels every row through one task; the row count comes from the
same per-bucket totals, so the split is one lazy plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ordered import with_running_totals

TIME, KEY = "order_purchase_timestamp", "order_id"


def _positions(df: DataFrame, time: str, key: str) -> DataFrame:
    return with_running_totals(df, [time, key], position="_pos", total="_n")


def _check_frac(name: str, f: float) -> None:
    if not 0.0 < f < 1.0:
        raise ValueError(f"{name} must lie strictly between 0 and 1, got {f}")


def with_time_split(df: DataFrame, test_frac: float = 0.2, time: str = TIME, key: str = KEY,
                    earlier_in_class: str | None = None) -> DataFrame:
    """Add ``split``: the earliest floor(n (1 - f)) rows are 'train', the rest 'test'.

    The cut is computed in double precision, so n = 90 and f = 0.3 give 62.
    With ``earlier_in_class``, a column of that name says how many earlier
    rows have the same ``late``.
    """
    _check_frac("test_frac", test_frac)
    late = F.col("late").cast("bigint")
    pos = with_running_totals(df, [time, key], {"_late_upto": late} if earlier_in_class else None, position="_pos", total="_n")
    cut = F.floor(F.col("_n").cast("double") * F.lit(1.0 - test_frac))
    out = pos.select("*", F.when(F.col("_pos") < cut, "train").otherwise("test").alias("split"))
    if not earlier_in_class:
        return out.select(*df.columns, "split")
    earlier = F.when(late == 1, F.col("_late_upto") - 1).otherwise(F.col("_pos") - F.col("_late_upto"))
    return out.select(*df.columns, "split", earlier.alias(earlier_in_class))


def with_three_way_split(df: DataFrame, valid_frac: float = 0.2, test_frac: float = 0.2, time: str = TIME,
                         key: str = KEY) -> DataFrame:
    """Add ``split`` in {'train', 'validation', 'test'} (about 64 / 16 / 20 percent by default).

    test_start = floor(n (1 - t)); valid_start = floor(test_start (1 - v)).
    """
    _check_frac("test_frac", test_frac)
    _check_frac("valid_frac", valid_frac)
    pos = _positions(df, time, key)
    test_start = F.floor(F.col("_n").cast("double") * F.lit(1.0 - test_frac))
    valid_start = F.floor(test_start.cast("double") * F.lit(1.0 - valid_frac))
    split = F.when(F.col("_pos") < valid_start, "train").when(F.col("_pos") < test_start, "validation").otherwise("test")
    return pos.select(*df.columns, split.alias("split"))


def split_summary(split_df: DataFrame, target: str = "late", time: str = TIME) -> DataFrame:
    """Rows, late rate and first and last purchase per split part."""
    order = F.when(F.col("split") == "train", 0).when(F.col("split") == "validation", 1).otherwise(2)
    return split_df.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col(target).cast("double")).alias("late_rate"),
        F.min(time).alias("start"), F.max(time).alias("end"),
    ).orderBy(order)
