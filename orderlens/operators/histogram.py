"""Equal-width histograms per group, every bin reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import equal_width_bin


def histogram(values: DataFrame, group: str, value: str, bins: int) -> DataFrame:
    """Equal-width histogram per group over [min, max], every bin reported.

    Bin b holds lo <= x < hi and the last bin also holds the maximum; a
    group whose values are all equal uses the range value - 0.5 to value + 0.5.
    """
    rng = values.groupBy(group).agg(F.min(value).alias("_mn"), F.max(value).alias("_mx")).select(
        group,
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).cast("double").alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).cast("double").alias("_hi"),
    )
    # One row per group: the range table is as small as the group list.
    binned = values.join(F.broadcast(rng), group).select(
        group, equal_width_bin(F.col(value).cast("double"), F.col("_lo"), F.col("_hi"), bins).alias("bin")
    )
    counts = binned.groupBy(group, "bin").agg(F.count(F.lit(1)).alias("n"))
    spine = rng.select(group, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("_hi") - F.col("_lo")) / float(bins)
    return spine.join(counts, [group, "bin"], "left").select(
        group, "bin",
        (F.col("_lo") + (F.col("bin") - 1).cast("double") * width).alias("lo"),
        F.when(F.col("bin") == bins, F.col("_hi")).otherwise(
            F.col("_lo") + F.col("bin").cast("double") * width).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )
