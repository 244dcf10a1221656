"""How far feature distributions moved between two samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import safe_div
from orderlens.operators.ordered import with_counts_up_to
from orderlens.operators.quantiles import long_values


def _parts() -> tuple[Column, Column]:
    return F.col("split") == "train", F.col("split") == "test"


def _known_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: the share of rows without a value in each part, and the numbers of those with one."""
    train, test = _parts()

    def entry(name: str) -> Column:
        missing, known = F.col(name).isNull(), F.col(name).isNotNull()
        return F.struct(
            F.lit(name).alias("feature"),
            safe_div(F.count_if(train & missing).cast("double"), F.count_if(train)).alias("missing_train"),
            safe_div(F.count_if(test & missing).cast("double"), F.count_if(test)).alias("missing_test"),
            F.count_if(train & known).alias("n_train"), F.count_if(test & known).alias("n_test"),
        )

    return df.agg(F.array(*[entry(c) for c in columns]).alias("_f")).select(F.inline("_f"))


def feature_drift(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Distance between the 'train' and 'test' distributions of each column, from 0 (equal) to 1 (apart).

    For numbers it is the largest gap between the two cumulative shares over
    all values, for categories half the summed difference of level shares.
    Numbers of all columns share one global order of distinct values, so
    neither a long nor a constant column needs a task of its own.
    """
    known = _known_values(df, [*numeric, *categorical])
    counts = dict(zip(("train", "test"), map(F.count_if, _parts()), strict=True))
    shares = with_counts_up_to(long_values(df, numeric, keep=["split"]), ["feature"], "value", counts)
    gap = F.abs(safe_div(F.col("train_upto").cast("double"), "train_total") - safe_div(F.col("test_upto").cast("double"), "test_total"))
    moved = shares.groupBy("feature").agg(F.max(gap).alias("drift"))
    levels = df.select("split", *[F.col(c).cast("string").alias(c) for c in categorical])
    levels = levels.unpivot(["split"], list(categorical), "feature", "level").where(F.col("level").isNotNull())
    levels = levels.groupBy("feature", "level").agg(*[c.alias(k) for k, c in counts.items()]).join(F.broadcast(known), "feature")
    apart = F.abs(safe_div(F.col("train").cast("double"), "n_train") - safe_div(F.col("test").cast("double"), "n_test"))
    moved = moved.unionByName(levels.groupBy("feature").agg((F.sum(apart) / 2).alias("drift")))
    out = known.join(F.broadcast(moved), "feature", "left").select("feature", "missing_train", "missing_test", "drift")
    return out.orderBy(F.desc_nulls_last("drift"), "feature")
