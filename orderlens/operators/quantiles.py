"""Exact and approximate quantiles of many columns at once.

Exact quantiles use linear interpolation between order statistics (the
definition of ``percentile`` and of pandas' default). ``exact_quantiles``
first brackets each quantile with a sketch and moves all values outside the
brackets to the nearest edge, which changes no quantile and leaves few
different values. It then reduces the long table to (feature, value, count)
with a map-side combined aggregate, so that only these few are shuffled, and
measures the largest number of distinct values of any feature:

* when it is at most ``max_buffer`` (default two million), Spark's
  ``percentile`` with the counts as frequencies finishes the job; its buffer
  holds one entry per distinct value of a feature, so that bound caps it;
* otherwise the values are numbered with the bucketed running totals of
  :mod:`orderlens.operators.ordered`, and the order statistics each quantile
  needs are picked with a broadcast lookup of features x probabilities rows.

Both give the same exact answer.

``exact_medians`` needs only the middle of each column. It brackets that by a
bounded draw of rows and then reads the wide table once, without a row for
each value.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, floor, inf

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ordered import with_running_totals


def long_values(df: DataFrame, columns: Sequence[str], name: str = "feature", value: str = "value",
                keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` into (feature, value) rows as double, NULL values dropped."""
    typed = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in columns])
    return typed.unpivot(list(keep), list(columns), name, value).where(F.col(value).isNotNull())


MAX_BUFFER = 2_000_000


#: Share of a group's values on either side of a quantile that its bracket holds; three times the error of the sketch.
MARGIN, ACCURACY = 0.003, 1000
#: Groups of fewer values are left as they are.
MIN_BRACKETED = 10_000


def _bracketed(long_df: DataFrame, probs: Sequence[float], group: str, value: str) -> DataFrame:
    """(group, value) rows with the same quantiles at ``probs`` but few different values in each large group.

    A value between two brackets becomes the upper edge of the lower one: as
    many values as before stand on either side of each quantile.
    """
    levels = sorted({float(p) for p in probs})
    around = [min(1.0, max(0.0, p + side)) for p in levels for side in (-MARGIN, MARGIN)]
    sketch = long_df.groupBy(F.col(group).alias("_g")).agg(
        F.count(value).alias("_size"), F.percentile_approx(value, around, ACCURACY).alias("_at"))
    edges = sketch.select("_g", "_size", *[F.col("_at")[i].alias(f"_e{i}") for i in range(len(around))])
    x = F.col(value)
    kept = F.when(F.col("_size") < MIN_BRACKETED, x).when(x < F.col("_e0"), F.col("_e0")).when(x <= F.col("_e1"), x)
    for i in range(2, len(around), 2):
        kept = kept.when(x < F.col(f"_e{i}"), F.col(f"_e{i - 1}")).when(x <= F.col(f"_e{i + 1}"), x)
    kept = kept.otherwise(F.col(f"_e{len(around) - 1}"))
    # One row per group.
    return long_df.join(F.broadcast(edges), F.col(group).eqNullSafe(F.col("_g"))).select(group, kept.alias(value))


def exact_quantiles(long_df: DataFrame, probs: Sequence[float], group: str = "feature",
                    value: str = "value", max_buffer: int = MAX_BUFFER) -> DataFrame:
    """Exact interpolated quantiles per group: rows (group, p, q).

    For n values and probability p the quantile sits at rank h = (n - 1) p
    (0-based); it is x[floor h] + (h - floor h)(x[ceil h] - x[floor h]).
    """
    counts = _bracketed(long_df, probs, group, value).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    widest = counts.groupBy(group).count().agg(F.max("count")).first()[0] or 0
    if widest <= max_buffer:
        arr = F.percentile(F.col(value), [float(p) for p in probs], F.col("_c"))
        agg = counts.groupBy(group).agg(arr.alias("_qs"))
        probs_arr = F.array(*[F.lit(float(p)) for p in probs])
        return agg.select(
            group, F.explode(F.arrays_zip(probs_arr.alias("p"), F.col("_qs").alias("q"))).alias("_z")
        ).select(group, F.col("_z.p").alias("p"), F.col("_z.q").alias("q"))
    return _ranked_quantiles(counts, probs, group, value)


def _ranked_quantiles(counts: DataFrame, probs: Sequence[float], group: str, value: str) -> DataFrame:
    """Order statistics from bucketed running counts over (group, value)."""
    ranked = with_running_totals(
        counts, [group, value], sums={"_cum": F.col("_c")}, position=None
    )
    # Group sizes and start offsets in the global (group, value) order.
    sizes = counts.groupBy(group).agg(F.sum("_c").alias("_n"))
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    targets = (
        sizes.select(group, "_n", F.explode(probs_arr).alias("p"))
        .select(group, "p", "_n", ((F.col("_n") - 1) * F.col("p")).alias("_h"))
        .select(group, "p", "_h", F.floor("_h").cast("bigint").alias("_lo"),
                F.ceil("_h").cast("bigint").alias("_hi"))
    )
    ranks = targets.select(group, F.col("_lo").alias("_r")).union(
        targets.select(group, F.col("_hi").alias("_r"))
    ).distinct()
    # Cumulative count within the group: subtract the group's start.
    starts = ranked.groupBy(group).agg(F.min(F.col("_cum") - F.col("_c")).alias("_start"))
    within = ranked.join(F.broadcast(starts), group).select(
        group, value, (F.col("_cum") - F.col("_start")).alias("_end"), "_c"
    )
    picked = within.join(
        F.broadcast(ranks),
        (within[group] == ranks[group]) & (F.col("_r") >= F.col("_end") - F.col("_c")) & (F.col("_r") < F.col("_end")),
        "inner",
    ).select(within[group].alias(group), F.col("_r"), F.col(value).alias("_x"))
    lo = picked.select(F.col(group).alias("_g1"), F.col("_r").alias("_lo"), F.col("_x").alias("_xlo"))
    hi = picked.select(F.col(group).alias("_g2"), F.col("_r").alias("_hi"), F.col("_x").alias("_xhi"))
    out = (
        targets.join(lo, (targets[group] == lo["_g1"]) & (targets["_lo"] == lo["_lo"]))
        .join(hi, (targets[group] == hi["_g2"]) & (targets["_hi"] == hi["_hi"]))
        .select(
            targets[group].alias(group), "p",
            (F.col("_xlo") + (F.col("_h") - targets["_lo"]) * (F.col("_xhi") - F.col("_xlo"))).alias("q"),
        )
    )
    return out


#: Rows, about, that bracket the medians.
DRAWN = 50_000
#: A bracket reaches so many standard errors of the draw to either side.
ERRORS = 5.0


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Exact interpolated median of each column's non-null values; a column with no value is absent.

    Values outside a column's bracket count as its nearest edge, which leaves
    few different values to tell apart. The numbers of values moved show
    whether the median was inside; a column where it was not goes to
    :func:`exact_quantiles`.
    """
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    brackets = _median_brackets(values, columns)

    def summary(c: str):
        x, (low, high) = F.col(c), (F.lit(edge) for edge in brackets[c])
        return F.struct(F.count(x).alias("n"), F.count_if(x < low).alias("below"), F.count_if(x > high).alias("above"),
                        F.percentile(F.least(F.greatest(x, F.when(x.isNotNull(), low)), F.when(x.isNotNull(), high)), 0.5).alias("q")).alias(c)

    row, medians, missed = values.agg(*map(summary, columns)).first(), {}, []
    for c in columns:
        s = row[c]
        middle = (s["n"] - 1) / 2
        if s["n"] and s["below"] <= floor(middle) and s["above"] <= s["n"] - 1 - ceil(middle):
            medians[c] = s["q"]
        elif s["n"]:
            missed.append(c)
    if missed:
        medians |= {r["feature"]: r["q"] for r in exact_quantiles(long_values(df, missed), [0.5]).collect()}
    return medians


def _median_brackets(values: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """For each column two values that its median very likely lies between."""
    n = values.count()
    if n <= DRAWN:
        return dict.fromkeys(columns, (-inf, inf))
    drawn, brackets = values.sample(DRAWN / n, seed=1).toArrow(), {}
    for c in columns:
        x = np.sort(drawn[c].drop_null().to_numpy())
        reach = ceil(ERRORS * len(x) ** 0.5 / 2)
        low, high = len(x) // 2 - reach, len(x) // 2 + reach
        brackets[c] = (float(x[low]), float(x[high])) if 0 <= low and high < len(x) else (-inf, inf)
    return brackets


def approx_quantiles(long_df: DataFrame, probs: Sequence[float], group: str = "feature",
                     value: str = "value", accuracy: int = 1000) -> DataFrame:
    """Approximate quantiles per group via ``percentile_approx``: rows (group, p, q).

    Each reported value is a value of the group whose rank is within
    ``n / accuracy`` of the exact rank; the sketch merges map-side.
    """
    arr = F.percentile_approx(value, [float(p) for p in probs], accuracy)
    agg = long_df.groupBy(group).agg(arr.alias("_qs"))
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    return agg.select(
        group, F.explode(F.arrays_zip(probs_arr.alias("p"), F.col("_qs").alias("q"))).alias("_z")
    ).select(group, F.col("_z.p").alias("p"), F.col("_z.q").alias("q"))
