"""Whole-analysis reports as one long table of headline figures.

Each report composes the individual jobs and returns rows
(section, item, value): the headline numbers of the descriptive and the
profiling analyses, each computed by the job that owns it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans import analytics as A
from orderlens.plans import profiling as P
from orderlens.schemas import EXPLORATION_CATEGORICAL, EXPLORATION_NUMERIC
from orderlens.sources.tables import TableBundle


def _rows(df: DataFrame, section: str, item, value) -> DataFrame:
    item = F.lit(item) if isinstance(item, str) else item
    return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                     F.col(value).cast("double").alias("value") if isinstance(value, str) else value.cast("double").alias("value"))


def _wide(df: DataFrame, section: str, columns: list[str]) -> list[DataFrame]:
    return [_rows(df, section, c, c) for c in columns]


def marketplace_analytics_report(t: TableBundle) -> DataFrame:
    """Overview, money, categories, repeat buying, gaps, open orders, statuses and review impact."""
    overview = A.order_overview(t)
    parts = _wide(overview, "overview", ["order_rows", "distinct_orders", "distinct_persons"])
    parts += _wide(A.gmv_totals(t), "money", ["total_gmv", "total_freight", "top3_share_pct"])
    top = A.top_categories(t).where(F.col("by") == "gmv")
    parts.append(_rows(top, "top_categories_by_gmv", F.concat_ws(" ", F.col("position"), F.col("category")), "gmv"))
    parts += _wide(A.repeat_purchase_rate(t), "repeat_buying", ["persons", "repeat_rate", "mean_orders_per_person"])
    parts += _wide(A.purchase_gap_stats(t), "purchase_gaps", ["n", "mean", "median", "q1", "q3", "std", "cv", "skew"])
    parts += _wide(A.purchase_gap_stats_positive(t), "purchase_gaps_positive",
                   ["n", "median", "q1", "q3", "skew", "zero_gaps_excluded"])
    ageing = A.open_order_ageing(t)
    parts.append(_rows(ageing, "open_orders", F.concat_ws(" ", F.col("order_status"), F.lit("orders")), "orders"))
    parts.append(_rows(ageing, "open_orders", F.concat_ws(" ", F.col("order_status"), F.lit("median_days")), "median_days"))
    status = A.order_status_share(t)
    parts.append(_rows(status, "statuses", "order_status", "share"))
    parts.append(_rows(status.limit(1), "statuses", "delivered_share", "delivered_share"))
    reviews = A.review_score_distribution(t)
    parts.append(_rows(reviews, "reviews", F.concat_ws("", F.lit("share_score_"), F.col("review_score")), "share"))
    parts.append(_rows(reviews.limit(1), "reviews", "mean_score", "mean_score"))
    impact = A.late_review_impact(t)
    parts.append(_rows(impact, "late_review_impact", F.concat_ws(" ", F.col("group"), F.lit("mean_score")), "mean_score"))
    parts.append(_rows(impact, "late_review_impact", F.concat_ws(" ", F.col("group"), F.lit("pct_1_star")), "pct_1_star"))
    fits = A.review_delay_regression(t)
    parts.append(_rows(fits, "review_delay_regression", F.concat_ws(" ", F.col("predictor"), F.lit("slope")), "slope"))
    parts.append(_rows(fits, "review_delay_regression", F.concat_ws(" ", F.col("predictor"), F.lit("r2")), "r2"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_exploration_report(exploration: DataFrame) -> DataFrame:
    """Class balance, missingness, spread, correlation with the label, riskiest levels and monthly rate."""
    num, cat = list(EXPLORATION_NUMERIC), list(EXPLORATION_CATEGORICAL)
    parts = [_rows(P.class_balance(exploration), "class_balance", "label", "share")]
    parts.append(_rows(P.missingness(exploration, num + cat), "missingness", "feature", "missing_fraction"))
    desc = P.describe_features(exploration, num)
    parts.append(_rows(desc, "median", "feature", "q50"))
    parts.append(_rows(P.target_correlation(exploration, num), "corr_with_late", "feature", "corr_with_late"))
    risky = P.riskiest_levels(P.categorical_lift(exploration, cat)).where(F.col("position") == 1)
    parts.append(_rows(risky, "riskiest_level_rate", F.concat_ws("=", F.col("feature"), F.col("category")), "late_rate"))
    monthly = P.monthly_late_rate(exploration)
    parts.append(_rows(monthly, "monthly_late_rate", F.date_format("month", "yyyy-MM"), "late_rate"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
