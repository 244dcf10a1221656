"""Marketplace analytics over orders of every status.

Category money and ratings, repeat purchasing and the gaps between a
person's orders, ageing of open orders, status and review-score shares, and
how late delivery relates to review scores. Aggregates over a bounded key
set (categories, statuses, scores, buckets) use small windows for their
table-wide totals; table-wide scalars over order rows (the as-of time) are
scalar subqueries, which Spark evaluates once and inlines.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.expressions import (
    bias_corrected_skew,
    days_between,
    exact_sum,
    right_closed_bucket,
    safe_div,
    whole_days,
)
from orderlens.operators.histogram import histogram
from orderlens.operators.ordered import with_previous
from orderlens.plans.features import DELIVERED, product_categories
from orderlens.sources.tables import TableBundle



def _whole() -> Window:
    """A window over the whole frame; used only on small aggregated tables."""
    return Window.partitionBy()


def _with_person(t: TableBundle) -> DataFrame:
    return t.shop_orders.join(
        t.order_customers.select("customer_id", "customer_unique_id"), "customer_id", "left"
    )


# ---------------------------------------------------------------- overview


def order_overview(t: TableBundle) -> DataFrame:
    """Order rows, purchase range, distinct orders and distinct persons, all statuses."""
    return _with_person(t).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.count_distinct("customer_unique_id").alias("distinct_persons"),
    )


# ---------------------------------------------------------------- categories


def _category_lines(t: TableBundle) -> DataFrame:
    """Lines whose product exists, with the English category or 'unknown'."""
    cats = product_categories(t.products, t.category_translation, fallback="unknown")
    return t.order_items.join(cats.select("product_id", "category"), "product_id", "inner")


def category_rating(t: TableBundle) -> DataFrame:
    """Mean review score per category; an order counts once per category per review."""
    pairs = _category_lines(t).where(F.col("order_id").isNotNull()).select("order_id", "category").distinct()
    reviews = t.order_reviews.select("order_id", "review_score")
    return pairs.join(reviews, "order_id", "inner").groupBy("category").agg(
        F.avg("review_score").alias("avg_rating")
    )


def category_stats(t: TableBundle) -> DataFrame:
    """GMV, distinct orders, lines, average order value, rating and GMV share per category."""
    per_cat = _category_lines(t).groupBy("category").agg(
        F.coalesce(exact_sum("price"), F.lit(0.0)).alias("gmv"),
        F.count_distinct("order_id").alias("orders"),
        F.count("order_item_id").alias("items"),
    )
    out = per_cat.join(category_rating(t), "category", "left")
    return out.select(
        "category", "gmv", "orders", "items",
        safe_div("gmv", "orders").alias("aov"),
        "avg_rating",
        safe_div(F.col("gmv") * 100.0, F.sum("gmv").over(_whole())).alias("gmv_share_pct"),
    )


def gmv_totals(t: TableBundle) -> DataFrame:
    """Total GMV of categorised lines, freight of all lines, and the top three categories' share."""
    stats = category_stats(t)
    top = Window.orderBy(F.desc("gmv"), F.asc("category"))
    cat_totals = stats.select(
        "gmv", "gmv_share_pct", F.row_number().over(top).alias("_pos")
    ).agg(
        F.sum("gmv").alias("total_gmv"),
        F.sum(F.when(F.col("_pos") <= 3, F.col("gmv_share_pct"))).alias("top3_share_pct"),
    )
    freight = t.order_items.agg(exact_sum("freight_value")).scalar()
    return cat_totals.select("total_gmv", freight.alias("total_freight"), "top3_share_pct")


def _average_rank(col: str) -> F.Column:
    """Descending rank where tied values share the truncated mean of their positions."""
    first = F.rank().over(Window.orderBy(F.desc(col)))
    ties = F.count(F.lit(1)).over(Window.partitionBy(col))
    return F.floor(first + (ties - 1) / 2.0).cast("int")


def category_ranks(t: TableBundle, n: int = 12) -> DataFrame:
    """Rank categories by orders and by GMV (ties share the truncated average rank); top ``n`` by GMV."""
    ranked = category_stats(t).select(
        "category", "orders", _average_rank("orders").alias("rank_orders"),
        "gmv", _average_rank("gmv").alias("rank_gmv"), "aov",
    )
    return ranked.orderBy(F.desc("gmv"), F.asc("category")).limit(n)


def top_categories(t: TableBundle, n: int = 10) -> DataFrame:
    """The ``n`` leading categories by GMV and the ``n`` leading by distinct orders."""
    stats = category_stats(t)
    parts = []
    for by in ("gmv", "orders"):
        w = Window.orderBy(F.desc(by), F.asc("category"))
        parts.append(
            stats.select(F.lit(by).alias("by"), F.row_number().over(w).alias("position"),
                         "category", "gmv", "orders", "aov").where(F.col("position") <= n)
        )
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- repeat buying


def _orders_per_person(t: TableBundle) -> DataFrame:
    return (
        _with_person(t).where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id").agg(F.count_distinct("order_id").alias("n_orders"))
    )


def repeat_purchase_rate(t: TableBundle) -> DataFrame:
    """Persons, persons with more than one order, their share, and mean orders per person."""
    return _orders_per_person(t).agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if(F.col("n_orders") > 1).alias("repeat_persons"),
        F.avg("n_orders").alias("mean_orders_per_person"),
    ).select(
        "persons", "repeat_persons", safe_div(F.col("repeat_persons").cast("double"), "persons").alias("repeat_rate"),
        "mean_orders_per_person",
    )


def orders_per_customer(t: TableBundle, n: int = 6) -> DataFrame:
    """Persons per order count, for the ``n`` smallest counts that occur."""
    return (
        _orders_per_person(t).groupBy("n_orders").agg(F.count(F.lit(1)).alias("customers"))
        .orderBy("n_orders").limit(n)
    )


def purchase_gaps(t: TableBundle) -> DataFrame:
    """Whole days since the same person's previous order, for every order after the first.

    The previous order is found in the global (person, time, order id)
    order with range buckets, so one very active account does not land in a
    single task.
    """
    rows = _with_person(t).where(F.col("customer_unique_id").isNotNull()).select(
        "order_id", "customer_unique_id", "order_purchase_timestamp"
    )
    prev = with_previous(
        rows, "customer_unique_id", ["order_purchase_timestamp", "order_id"],
        "order_purchase_timestamp", "_prev_ts",
    )
    return prev.where(F.col("_prev_ts").isNotNull()).select(
        "order_id", "customer_unique_id", whole_days("_prev_ts", "order_purchase_timestamp").alias("gap_days")
    )


def _gap_summary(gaps: DataFrame) -> list:
    x = F.col("gap_days")
    return [
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.percentile(x, 0.5).alias("median"),
        F.percentile(x, 0.25).alias("q1"),
        F.percentile(x, 0.75).alias("q3"),
        F.stddev_samp(x).alias("std"),
        bias_corrected_skew(x).alias("skew"),
    ]


def _gap_stats(gaps: DataFrame) -> DataFrame:
    # Gaps are whole days, so the exact percentile buffers hold at most one
    # entry per distinct day count.
    return gaps.agg(*_gap_summary(gaps)).select(
        "n", "mean", "median", "q1", "q3", "std", safe_div("std", "mean").alias("cv"), "skew",
    )


def purchase_gap_stats(t: TableBundle) -> DataFrame:
    """Count, mean, median, quartiles, sample std, CV and bias-corrected skew of the gaps."""
    return _gap_stats(purchase_gaps(t))


def purchase_gap_stats_positive(t: TableBundle) -> DataFrame:
    """The gap summary over gaps above zero days, and how many zero-day gaps were left out."""
    gaps = purchase_gaps(t)
    x = F.col("gap_days")
    positive = F.when(x > 0, x)
    return gaps.agg(
        F.count(positive).alias("n"),
        F.avg(positive).alias("mean"),
        F.percentile(positive, 0.5).alias("median"),
        F.percentile(positive, 0.25).alias("q1"),
        F.percentile(positive, 0.75).alias("q3"),
        F.stddev_samp(positive).alias("std"),
        bias_corrected_skew(positive).alias("skew"),
        F.count_if(x == 0).alias("zero_gaps_excluded"),
    ).select("n", "mean", "median", "q1", "q3", "std", safe_div("std", "mean").alias("cv"), "skew",
             "zero_gaps_excluded")


def purchase_gap_histogram(t: TableBundle, bins: int = 52, max_days: int = 365) -> DataFrame:
    """52-bin histograms of gaps up to a year: all gaps, and gaps above zero."""
    gaps = purchase_gaps(t).where(F.col("gap_days") <= max_days)
    both = gaps.select(F.lit("all").alias("variant"), "gap_days").unionByName(
        gaps.where(F.col("gap_days") > 0).select(F.lit("positive").alias("variant"), "gap_days")
    )
    return histogram(both, "variant", "gap_days", bins)


# ---------------------------------------------------------------- open orders and statuses


def open_order_ageing(t: TableBundle) -> DataFrame:
    """Per open status: orders, median and maximum idle days, share past the promise.

    The as-of time is the latest purchase of any order; idle time runs from
    the latest known of purchase, approval and carrier hand-over.
    """
    orders = t.shop_orders
    as_of = orders.agg(F.max("order_purchase_timestamp")).scalar()
    last_event = F.greatest("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date")
    open_rows = orders.where(F.col("order_status") != DELIVERED).select(
        "order_status",
        whole_days(last_event, as_of).alias("idle_days"),
        F.coalesce(as_of > F.col("order_estimated_delivery_date"), F.lit(False)).cast("int").alias("_overdue"),
    )
    return open_rows.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.bround(F.percentile("idle_days", 0.5), 0).cast("bigint").alias("median_days"),
        F.max("idle_days").alias("max_days"),
        F.avg("_overdue").alias("pct_overdue"),
    )


def order_status_share(t: TableBundle) -> DataFrame:
    """Orders and share per status, and the delivered share of all orders."""
    per = t.shop_orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(_whole())
    delivered = F.sum(F.when(F.col("order_status") == DELIVERED, F.col("orders")).otherwise(0)).over(_whole())
    return per.select(
        "order_status", "orders", (F.col("orders") / total).alias("share"), (delivered / total).alias("delivered_share")
    )


def review_score_distribution(t: TableBundle) -> DataFrame:
    """Share of reviews per score and the overall mean score."""
    per = t.order_reviews.where(F.col("review_score").isNotNull()).groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews")
    )
    total = F.sum("reviews").over(_whole())
    return per.select(
        "review_score", "reviews", (F.col("reviews") / total).alias("share"),
        (F.sum(F.col("review_score") * F.col("reviews")).over(_whole()) / total).alias("mean_score"),
    )


# ---------------------------------------------------------------- reviews and lateness


def delivered_with_flag(orders: DataFrame) -> DataFrame:
    """Delivered orders, late when delivered after the promise; no delivery date counts as on time."""
    return orders.where(F.col("order_status") == DELIVERED).select(
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date",
        F.coalesce(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), F.lit(False))
        .alias("_late"),
    )


def late_review_impact(t: TableBundle) -> DataFrame:
    """Mean score, one-star share and order-review pairs for late and on-time deliveries."""
    delivered = delivered_with_flag(t.shop_orders)
    late_share = delivered.agg(F.avg(F.col("_late").cast("double"))).scalar()
    joined = delivered.join(t.order_reviews.select("order_id", "review_score"), "order_id", "inner")
    return joined.groupBy(F.when(F.col("_late"), "late").otherwise("on-time").alias("group")).agg(
        F.avg("review_score").alias("mean_score"),
        F.avg((F.col("review_score") == 1).cast("double")).alias("pct_1_star"),
        F.count(F.lit(1)).alias("orders"),
    ).select("group", "mean_score", "pct_1_star", "orders", late_share.alias("late_share"))


def review_delay_rows(t: TableBundle) -> DataFrame:
    """Delivered order-review pairs with days to deliver and days past the promise, complete rows only."""
    rows = t.shop_orders.where(F.col("order_status") == DELIVERED).join(
        t.order_reviews.select("order_id", "review_score"), "order_id", "inner"
    ).select(
        F.col("review_score").cast("double").alias("score"),
        days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("days_to_deliver"),
        days_between("order_estimated_delivery_date", "order_delivered_customer_date").alias("days_late_vs_eta"),
    )
    return rows.dropna(subset=["score", "days_to_deliver", "days_late_vs_eta"])


def _student_t_two_sided(t_stat: float, dof: float) -> float:
    """Two-sided p-value of a t statistic: I_{dof/(dof+t^2)}(dof/2, 1/2)."""
    x = dof / (dof + t_stat * t_stat)
    return _reg_incomplete_beta(dof / 2.0, 0.5, x)


def _reg_incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function by its continued fraction (Lentz's method)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    if x > (a + 1.0) / (a + b + 2.0):
        return 1.0 - _reg_incomplete_beta(b, a, 1.0 - x)
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    tiny, f, c, d = 1e-300, 1.0, 1.0, 0.0
    for i in range(0, 400):
        m = i // 2
        if i == 0:
            num = 1.0
        elif i % 2 == 0:
            num = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        else:
            num = -((a + m) * (a + b + m) * x) / ((a + 2 * m) * (a + 2 * m + 1))
        d = 1.0 + num * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + num / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        f *= c * d
        if abs(1.0 - c * d) < 1e-15:
            break
    return math.exp(ln_front) * (f - 1.0) / a


@F.pandas_udf(T.DoubleType())
def _two_sided_p(t_stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(
        [None if (pd.isna(a) or pd.isna(b) or b <= 0) else _student_t_two_sided(float(a), float(b))
         for a, b in zip(t_stat, dof)],
        dtype="float64",
    )


def review_delay_regression(t: TableBundle) -> DataFrame:
    """Least-squares fits of review score on days to deliver and on days past the promise.

    Slope, intercept and R^2 come from Spark's ``regr_*`` aggregates in one
    pass; the slope's two-sided p-value is evaluated on the two result rows.
    """
    rows = review_delay_rows(t)
    fits = []
    for predictor in ("days_to_deliver", "days_late_vs_eta"):
        y, x = F.col("score"), F.col(predictor)
        fits.append(
            rows.agg(
                F.regr_count(y, x).alias("n_obs"),
                F.regr_slope(y, x).alias("slope"),
                F.regr_intercept(y, x).alias("intercept"),
                F.regr_r2(y, x).alias("r2"),
                F.regr_sxx(y, x).alias("_sxx"),
                F.regr_syy(y, x).alias("_syy"),
                F.regr_sxy(y, x).alias("_sxy"),
            ).select(F.lit(predictor).alias("predictor"), "*")
        )
    both = fits[0].unionByName(fits[1])
    valid = (F.col("n_obs") >= 3) & (F.col("_sxx") > 0)
    dof = (F.col("n_obs") - 2).cast("double")
    sse = F.greatest(F.col("_syy") - F.col("slope") * F.col("_sxy"), F.lit(0.0))
    se = F.sqrt(sse / dof / F.col("_sxx"))
    t_stat = F.when(se > 0, F.col("slope") / se)
    p = F.when(valid & (se == 0), F.lit(0.0)).when(valid, _two_sided_p(t_stat, dof))
    return both.select(
        "predictor", F.col("n_obs").cast("bigint").alias("n_obs"),
        F.when(valid, F.col("slope")).alias("slope"),
        F.when(valid, F.col("intercept")).alias("intercept"),
        F.when(valid, F.col("r2")).alias("r2"),
        p.alias("p_value"),
    )


ETA_EDGES = (-20.0, -10.0, -5.0, 0.0, 5.0, 10.0, 20.0)
ETA_LABELS = ("<=-20", "-20..-10", "-10..-5", "-5..0", "0..5", "5..10", "10..20", ">20")


def review_by_eta_bucket(t: TableBundle) -> DataFrame:
    """Mean review score in eight right-closed buckets of days past the promise; empty buckets kept."""
    rows = review_delay_rows(t)
    per = rows.groupBy(right_closed_bucket("days_late_vs_eta", ETA_EDGES).alias("bucket_index")).agg(
        F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("reviews")
    )
    spine = t.shop_orders.sparkSession.createDataFrame(
        [(i + 1, label) for i, label in enumerate(ETA_LABELS)], "bucket_index int, bucket string"
    )
    return F.broadcast(spine).join(per, "bucket_index", "left").select(
        "bucket_index", "bucket", "mean_score", F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews")
    )


def seller_late_rate(t: TableBundle, min_n: int = 30) -> DataFrame:
    """Late rate, orders and lift per primary seller, for sellers with at least ``min_n`` delivered orders.

    Orders are those of the late label (delivered, delivery date known); the
    seller is the order's primary seller. The base rate is over all these
    orders before the support filter.
    """
    from orderlens.plans.features import late_label, primary_seller

    rows = late_label(t.shop_orders).join(primary_seller(t.order_items), "order_id", "left")
    base = rows.agg(F.avg(F.col("late").cast("double"))).scalar()
    per = rows.groupBy(F.coalesce("primary_seller_id", F.lit("missing")).alias("seller_id")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg(F.col("late").cast("double")).alias("late_rate")
    )
    return per.where(F.col("orders") >= min_n).select(
        "seller_id", "orders", "late_rate", F.when(base != 0, F.col("late_rate") / base).alias("lift_vs_base")
    )


def delivery_time_by_state(t: TableBundle) -> DataFrame:
    """Days from purchase to delivery per customer state: orders, mean, median, 90th percentile, late share.

    Delivered orders with a delivery date; days are fractional. The exact
    percentiles run on pre-aggregated (state, days) counts whose size is
    checked first (see :func:`orderlens.operators.quantiles.exact_quantiles`).
    """
    from orderlens.operators.quantiles import exact_quantiles

    rows = t.shop_orders.where(
        (F.col("order_status") == DELIVERED) & F.col("order_delivered_customer_date").isNotNull()
    ).join(t.order_customers.select("customer_id", "customer_state"), "customer_id", "left").select(
        F.coalesce("customer_state", F.lit("missing")).alias("customer_state"),
        days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("days"),
        F.coalesce(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), F.lit(False))
        .cast("double").alias("_late"),
    )
    stats = rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("days").alias("mean_days"), F.avg("_late").alias("late_share")
    )
    qs = exact_quantiles(rows.select(F.col("customer_state").alias("feature"), F.col("days").alias("value")),
                         [0.5, 0.9])
    wide = qs.groupBy("feature").pivot("p", [0.5, 0.9]).agg(F.first("q")).toDF("customer_state", "median_days", "p90_days")
    return stats.join(wide, "customer_state", "left").select(
        "customer_state", "orders", "mean_days", "median_days", "p90_days", "late_share"
    )


def payment_mix_by_month(t: TableBundle) -> DataFrame:
    """Payments per purchase month, type and number of instalments, with their shares of the month and of the type.

    Every payment row of a known order counts once, whatever the order's status.
    """
    months = t.shop_orders.select("order_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"))
    mix = t.order_payments.join(months, "order_id").groupBy("month", "payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payments"), F.coalesce(exact_sum("payment_value"), F.lit(0.0)).alias("payment_value")
    )
    # Windows over the counted combinations: a few hundred rows a month.
    of_month, of_type = (F.sum("payments").over(Window.partitionBy(*keys)) for keys in (["month"], ["month", "payment_type"]))
    return mix.select("*", (of_type / of_month).alias("type_share"), (F.col("payments") / of_type).alias("installment_share"))
