"""Profiling of features against a binary target.

All functions are generic over ``(df, columns, target)`` and cover every
column in one pass: wide aggregates for per-column moments, and an unpivot
to (feature, value) rows for anything per level or per bin, so each profile
is one shuffle regardless of the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import safe_div
from orderlens.operators.histogram import histogram
from orderlens.operators.quantiles import approx_quantiles, exact_quantiles, long_values

TARGET = "late"


def _feature_spine(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column name, in the given order (bounded by the column list)."""
    return df.sparkSession.createDataFrame(
        [(c, i) for i, c in enumerate(columns)], "feature string, _idx int"
    )


def _clamp_unit(r: Column) -> Column:
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


# ---------------------------------------------------------------- table summaries


def class_balance(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Count and share of both classes; a class with no rows shows 0."""
    counts = df.groupBy(F.col(target).cast("int").alias("late")).agg(F.count(F.lit(1)).alias("_n"))
    spine = df.sparkSession.createDataFrame([(0, "on-time"), (1, "late")], "late int, label string")
    joined = F.broadcast(spine).join(counts, "late", "left").select(
        "late", "label", F.coalesce("_n", F.lit(0)).cast("bigint").alias("orders")
    )
    return joined.select(
        "late", "label", "orders", safe_div(F.col("orders").cast("double"), F.sum("orders").over(Window.partitionBy()))
        .alias("share"),
    )


def dataset_summary(df: DataFrame, target: str = TARGET, time: str = "order_purchase_timestamp") -> DataFrame:
    """Rows, column count, late rate, on-time-to-late ratio and purchase date range."""
    rate = F.avg(F.col(target).cast("double"))
    return df.agg(
        F.count(F.lit(1)).alias("rows"), rate.alias("late_rate"),
        F.to_date(F.min(time)).alias("start_date"), F.to_date(F.max(time)).alias("end_date"),
    ).select(
        "rows", F.lit(len(df.columns)).cast("int").alias("columns"), "late_rate",
        F.when(F.col("late_rate") != 0, (1 - F.col("late_rate")) / F.col("late_rate")).alias("on_time_to_late_ratio"),
        "start_date", "end_date",
    )


def missingness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Share of NULL values per column, non-zero only, largest first."""
    wide = df.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in columns])
    long = wide.unpivot([], list(columns), "feature", "missing_fraction")
    return long.where(F.col("missing_fraction") > 0).orderBy(F.desc("missing_fraction"), "feature")


# ---------------------------------------------------------------- numeric profiles


def _moments(long: DataFrame) -> DataFrame:
    v = F.col("value")
    return long.groupBy("feature").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"),
    )


def _describe(df: DataFrame, columns: Sequence[str], quantiles) -> DataFrame:
    long = long_values(df, columns)
    qs = quantiles(long, [0.25, 0.5, 0.75])
    wide_q = qs.groupBy("feature").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("q"))
    wide_q = wide_q.toDF("feature", "q25", "q50", "q75")
    out = _feature_spine(df, columns).join(_moments(long), "feature", "left").join(wide_q, "feature", "left")
    return out.select(
        "feature", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min",
        "q25", "q50", "q75", "max",
    )


def describe_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per column."""
    return _describe(df, columns, exact_quantiles)


def approx_describe_features(df: DataFrame, columns: Sequence[str], accuracy: int = 1000) -> DataFrame:
    """As :func:`describe_features` with sketch quartiles (rank error at most count / accuracy)."""
    return _describe(df, columns, lambda long, probs: approx_quantiles(long, probs, accuracy=accuracy))


def describe_modelling_table(df: DataFrame, columns: Sequence[str], time: str = "order_purchase_timestamp") -> DataFrame:
    """:func:`describe_features` of ``columns`` and, as naive times in columns of their own, the same of the purchase time.

    Times are rounded down to the second. They have no standard deviation.
    """
    numbers = ("mean", "std", "min", "q25", "q50", "q75", "max")
    seconds = df.select(F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time)).alias(time))
    when = describe_features(seconds, [time])

    def moment(name: str) -> Column:
        return F.timestamp_add("SECOND", F.floor(name), F.lit("1970-01-01").cast("timestamp_ntz")).alias(f"{name}_time")

    times = [moment(n) for n in ("mean", "min", "q25", "q50", "q75", "max")]
    when = when.select(F.col("feature").alias("column"), "count", *[F.lit(None).cast("double").alias(n) for n in numbers], *times)
    rest = describe_features(df, columns).withColumnRenamed("feature", "column")
    return when.unionByName(rest, allowMissingColumns=True)


def clipped_histograms(df: DataFrame, columns: Sequence[str], q: float = 0.99, bins: int = 40) -> DataFrame:
    """Equal-width histogram of each column after capping it at its exact ``q`` quantile."""
    long = long_values(df, columns)
    caps = exact_quantiles(long, [q]).select("feature", F.col("q").alias("_cap"))
    clipped = long.join(F.broadcast(caps), "feature").select(
        "feature", F.least(F.col("value"), F.col("_cap")).alias("value")
    )
    return histogram(clipped, "feature", "value", bins)


def _quantile_bins(long: DataFrame, edges: DataFrame, target: str) -> DataFrame:
    """Late rate per bin given sorted distinct edges per feature (right-closed, first bin closed)."""
    usable = edges.where(F.size("_edges") >= 2)
    binned = long.join(F.broadcast(usable), "feature").select(
        "feature", target,
        F.greatest(F.lit(1), F.size(F.filter("_edges", lambda e: e < F.col("value")))).alias("bin"),
        "_edges",
    )
    return binned.groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("orders"), F.avg(F.col(target).cast("double")).alias("late_rate"),
        F.first("_edges").alias("_edges"),
    ).select(
        "feature", F.col("bin").cast("int").alias("bin"),
        F.element_at("_edges", F.col("bin")).alias("lo"), F.element_at("_edges", F.col("bin") + 1).alias("hi"),
        "orders", "late_rate",
    )


def _edges(qs: DataFrame) -> DataFrame:
    return qs.groupBy("feature").agg(F.array_sort(F.array_distinct(F.collect_list("q"))).alias("_edges"))


def decile_target_rate(df: DataFrame, columns: Sequence[str], target: str = TARGET, q: int = 10) -> DataFrame:
    """Late rate per exact quantile bin of each column; duplicate edges merge, empty bins vanish."""
    long = long_values(df, columns, keep=[target])
    probs = [k / q for k in range(q + 1)]
    return _quantile_bins(long, _edges(exact_quantiles(long, probs)), target)


def approx_decile_target_rate(df: DataFrame, columns: Sequence[str], target: str = TARGET, q: int = 10,
                              accuracy: int = 1000) -> DataFrame:
    """As :func:`decile_target_rate` with sketch edges; counts and rates are exact for those edges."""
    long = long_values(df, columns, keep=[target])
    probs = [k / q for k in range(q + 1)]
    return _quantile_bins(long, _edges(approx_quantiles(long, probs, accuracy=accuracy)), target)


def _pearson(y: Column, x: Column) -> Column:
    """Pearson r over rows where both are non-null; NULL when either is constant there."""
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return _clamp_unit(r)


def target_correlation(df: DataFrame, columns: Sequence[str], target: str = TARGET) -> DataFrame:
    """Point-biserial (Pearson) correlation of each column with the target."""
    y = F.col(target).cast("double")
    wide = df.agg(*[_pearson(y, F.col(c).cast("double")).alias(c) for c in columns])
    return wide.unpivot([], list(columns), "feature", "corr_with_late")


def _partial_gram(shift: list[float]):
    """Per-partition sums for pairwise-complete Pearson correlation of shifted columns.

    For columns x (NULL as NaN) shifted by their minimum and masks m = known:
    n = M'M, sx = X0'M, sxx = (X0^2)'M, sxy = X0'X0, where X0 is x with NaN
    as 0. One output row per column pair per partition.
    """
    shift_arr = np.asarray(shift, dtype="float64")
    k = len(shift)

    def run(batches):
        n = np.zeros((k, k)); sx = np.zeros((k, k)); sxx = np.zeros((k, k)); sxy = np.zeros((k, k))
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan) - shift_arr
            m = (~np.isnan(x)).astype("float64")
            x0 = np.where(m > 0, x, 0.0)
            n += m.T @ m
            sx += x0.T @ m
            sxx += (x0 * x0).T @ m
            sxy += x0.T @ x0
        i, j = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({
            "i": i.ravel().astype("int32"), "j": j.ravel().astype("int32"), "n": n.ravel(),
            "sx": sx.ravel(), "sy": sx.T.ravel(), "sxx": sxx.ravel(), "syy": sxx.T.ravel(), "sxy": sxy.ravel(),
        })

    return run


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns on pairwise-complete rows.

    Each task accumulates the pairwise sums of its rows with NumPy (columns
    shifted by their minimum, so a constant column has exactly zero spread);
    Spark adds the per-task partial sums, so the work is one scan plus a
    shuffle of columns^2 rows per task.
    """
    cols = list(columns)
    mins = df.agg(*[F.min(F.col(c).cast("double")).alias(c) for c in cols]).first()
    shift = [0.0 if mins[c] is None else float(mins[c]) for c in cols]
    values = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    parts = values.mapInPandas(
        _partial_gram(shift), "i int, j int, n double, sx double, sy double, sxx double, syy double, sxy double"
    )
    sums = parts.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")])
    n = F.col("n")
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    # Spread lost to rounding counts as none: the column is constant on these rows.
    ok = (n >= 2) & (vx > F.col("sxx") * 1e-12) & (vy > F.col("syy") * 1e-12)
    r = _clamp_unit(F.when(ok, cxy / F.sqrt(vx * vy)))
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)], "_k int, _name string")
    a = F.broadcast(names.select(F.col("_k").alias("i"), F.col("_name").alias("feature_a")))
    b = F.broadcast(names.select(F.col("_k").alias("j"), F.col("_name").alias("feature_b")))
    return sums.join(a, "i").join(b, "j").select(
        "feature_a", "feature_b", F.when(F.col("i") == F.col("j"), F.when(r.isNotNull(), F.lit(1.0))).otherwise(r).alias("r")
    )


# ---------------------------------------------------------------- categorical profiles


def _long_levels(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    typed = df.select(F.col(target).cast("int").alias(target), *[F.col(c).cast("string").alias(c) for c in columns])
    return typed.unpivot([target], list(columns), "feature", "level")


def categorical_lift(df: DataFrame, columns: Sequence[str], target: str = TARGET, min_n: int = 100) -> DataFrame:
    """Orders, late rate and lift over the overall rate per feature level with at least ``min_n`` orders.

    NULL is the level 'missing'. The overall rate is taken over all rows,
    before the support filter.
    """
    base = df.agg(F.avg(F.col(target).cast("double"))).scalar()
    long = _long_levels(df, columns, target)
    per = long.groupBy("feature", F.coalesce("level", F.lit("missing")).alias("category")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg(F.col(target).cast("double")).alias("late_rate")
    )
    return per.where(F.col("orders") >= min_n).select(
        "feature", "category", "orders", "late_rate",
        F.when(base != 0, F.col("late_rate") / base).alias("lift_vs_base"),
    )


def riskiest_levels(lift: DataFrame, n: int = 8) -> DataFrame:
    """The ``n`` highest-rate levels per feature (ties: more orders, then level name)."""
    w = Window.partitionBy("feature").orderBy(F.desc("late_rate"), F.desc("orders"), F.asc("category"))
    return lift.select("*", F.row_number().over(w).alias("position")).where(F.col("position") <= n).select(
        "feature", F.col("position").cast("int").alias("position"), "category", "orders", "late_rate", "lift_vs_base"
    )


def monthly_late_rate(df: DataFrame, target: str = TARGET, time: str = "order_purchase_timestamp") -> DataFrame:
    """Late rate and volume per purchase month, every month between the first and last kept."""
    month = F.trunc(F.to_date(time), "month")
    per = df.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg(F.col(target).cast("double")).alias("late_rate")
    )
    return month_spine_join(per)


def month_spine_join(per_month: DataFrame) -> DataFrame:
    """Left-join per-month rows (month, orders, late_rate) onto every month from first to last."""
    bounds = per_month.agg(F.min("month").alias("_a"), F.max("month").alias("_b"))
    spine = bounds.where(F.col("_a").isNotNull()).select(
        F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return spine.join(per_month, "month", "left").select(
        "month", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "late_rate"
    )


def encoded_width(df: DataFrame, columns: Sequence[str], min_frequency: int = 20) -> DataFrame:
    """One-hot width per feature: frequent levels plus one shared column if any level is rare."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot([], list(columns), "feature", "level")
    counts = long.where(F.col("level").isNotNull()).groupBy("feature", "level").agg(F.count(F.lit(1)).alias("_n"))
    per = counts.groupBy("feature").agg(
        F.count_if(F.col("_n") >= min_frequency).alias("_freq"), F.count_if(F.col("_n") < min_frequency).alias("_rare")
    )
    return _feature_spine(df, columns).join(per, "feature", "left").select(
        "feature",
        (F.coalesce("_freq", F.lit(0)) + F.when(F.coalesce("_rare", F.lit(0)) > 0, 1).otherwise(0))
        .cast("int").alias("encoded_width"),
    )


def cramers_v(df: DataFrame, columns: Sequence[str], target: str = TARGET) -> DataFrame:
    """Cramer's V of each feature with the target, no continuity correction; NULL is a level.

    chi2 / n is computed as sum(O^2 / (row total x column total)) - 1 over the
    non-empty cells, which needs no zero-filled table.
    """
    cells = _long_levels(df, columns, target).groupBy("feature", "level", target).agg(F.count(F.lit(1)).alias("_o"))
    # Products of counts leave the range of 64-bit integers from about 3 billion rows a cell.
    cells = cells.withColumn("_o", F.col("_o").cast("double"))
    # Windows over the contingency cells: bounded by levels x classes.
    by_level = Window.partitionBy("feature", "level")
    by_class = Window.partitionBy("feature", target)
    terms = cells.select(
        "feature", "level", target,
        (F.col("_o") * F.col("_o") / (F.sum("_o").over(by_level) * F.sum("_o").over(by_class))).alias("_t"),
    )
    per = terms.groupBy("feature").agg(
        (F.sum("_t") - 1).alias("_phi2"),
        (F.count_distinct("level") + F.max(F.col("level").isNull().cast("int"))).alias("_r"),
        F.count_distinct(target).alias("_c"),
    )
    k = F.greatest(F.lit(1), F.least(F.col("_r") - 1, F.col("_c") - 1))
    v = F.when((F.col("_r") < 2) | (F.col("_c") < 2), F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), F.sqrt(F.greatest(F.lit(0.0), F.col("_phi2")) / k))
    )
    return _feature_spine(df, columns).join(per, "feature", "left").select(
        "feature", F.coalesce(v, F.lit(0.0)).alias("cramers_v")
    )


def categorical_selection(df: DataFrame, columns: Sequence[str], target: str = TARGET, max_width: int = 80,
                          min_v: float = 0.02, min_frequency: int = 20) -> DataFrame:
    """Pick categorical features for one-hot encoding within a width budget, strongest association first.

    If the total width fits, every feature is kept. Otherwise features are
    scanned by Cramer's V (descending, then listed order): a feature is kept
    when its V reaches ``min_v`` and it fits the remaining budget, or when
    nothing is kept yet; a miss does not stop the scan.
    """
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot([], list(columns), "feature", "level")
    uniq = long.groupBy("feature").agg(
        (F.count_distinct("level") + F.max(F.col("level").isNull().cast("int"))).cast("bigint").alias("n_unique_train")
    )
    prof = (
        _feature_spine(df, columns).join(uniq, "feature", "left")
        .join(encoded_width(df, columns, min_frequency), "feature", "left")
        .join(cramers_v(df, columns, target), "feature", "left")
        .select("feature", "_idx", F.coalesce("n_unique_train", F.lit(0)).cast("bigint").alias("n_unique_train"),
                F.col("encoded_width").alias("encoded_width_train"), F.col("cramers_v").alias("cramers_v_to_target"))
    )
    # One entry per feature, so the fold below runs over a list as long as the feature list.
    entry = F.struct(
        (-F.col("cramers_v_to_target")).alias("nv"), F.col("_idx").alias("idx"), F.col("feature").alias("f"),
        F.col("encoded_width_train").alias("w"), F.col("cramers_v_to_target").alias("v"),
    )
    fold = F.expr(
        f"""aggregate(_entries, named_struct('used', 0, 'any', false, 'kept', CAST(array() AS array<string>)),
           (acc, e) -> IF(e.v >= {float(min_v)} AND (acc.used + e.w <= {int(max_width)} OR NOT acc.any),
                          named_struct('used', acc.used + e.w, 'any', true, 'kept', concat(acc.kept, array(e.f))),
                          acc)).kept"""
    )
    decision = prof.agg(
        F.array_sort(F.collect_list(entry)).alias("_entries"), F.sum("encoded_width_train").alias("_total")
    ).select(fold.alias("_kept"), "_total")
    out = prof.withColumn("_kept", decision.select("_kept").scalar()).withColumn(
        "_total", decision.select("_total").scalar()
    )
    within = F.col("_total") <= max_width
    kept = F.array_contains("_kept", F.col("feature"))
    return out.orderBy("_idx").select(
        "feature", "n_unique_train", "encoded_width_train", "cramers_v_to_target",
        (within | kept).alias("selected"),
        F.when(within, "within one-hot budget").when(kept, "kept: stronger target association")
        .otherwise("dropped: lower association or budget pressure").alias("reason"),
    )


def most_frequent_customer(df: DataFrame, min_orders: int = 3) -> DataFrame:
    """The person with the most rows (ties: smallest id), among persons with at least ``min_orders``."""
    per = df.where(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders")
    )
    return per.where(F.col("orders") >= min_orders).orderBy(F.desc("orders"), "customer_unique_id").limit(1)
