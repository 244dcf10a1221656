"""Metrics of a probabilistic classifier of the late label.

Every metric takes ``(df, label, score)``. Curves are built from one
aggregate per distinct score (positives and negatives at that score) and
running sums over the scores in descending order, computed with range
buckets rather than a single-task window, so a continuous score over
billions of rows stays distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ordered import with_running_totals
from orderlens.operators.quantiles import exact_quantiles

LABEL, SCORE = "late", "score"


def _score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    y = F.col(label).cast("int")
    return df.where(F.col(score).isNotNull()).groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg")
    )


def _curve(df: DataFrame, label: str, score: str) -> DataFrame:
    counts = _score_counts(df, label, score)
    cum = with_running_totals(
        counts, [("threshold", "desc")], sums={"tp": F.col("_pos"), "fp": F.col("_neg")}, position=None
    )
    totals = counts.agg(F.sum("_pos").alias("P"), F.sum("_neg").alias("N"))
    p_all, n_all = totals.select("P").scalar(), totals.select("N").scalar()
    return cum.select(
        "threshold", "_pos", "_neg", F.col("tp").cast("bigint").alias("tp"), F.col("fp").cast("bigint").alias("fp"),
        p_all.cast("bigint").alias("_P"), n_all.cast("bigint").alias("_N"),
    )


def precision_recall_curve(df: DataFrame, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Precision and recall at every distinct score t, predicting late when score >= t."""
    c = _curve(df, label, score)
    return c.select(
        "threshold", "tp", "fp",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("_P") > 0, F.col("tp") / F.col("_P")).alias("recall"),
    )


def _f1_at_thresholds(c: DataFrame) -> DataFrame:
    f1 = F.when(F.col("tp") == 0, F.lit(0.0)).otherwise(2 * F.col("tp") / (F.col("tp") + F.col("fp") + F.col("_P")))
    return c.select("threshold", f1.alias("f1"))


def best_f1_threshold(df: DataFrame, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """The distinct score with the highest F1 (ties to the lowest), and that F1; no row if no rows."""
    return _f1_at_thresholds(_curve(df, label, score)).orderBy(F.desc("f1"), F.asc("threshold")).limit(1)


def average_precision(df: DataFrame, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Step-sum average precision: sum over thresholds of (recall gain) x precision; NULL without positives."""
    c = _curve(df, label, score)
    term = F.col("_pos") / F.col("_P") * (F.col("tp") / (F.col("tp") + F.col("fp")))
    return c.agg(F.sum(F.when(F.col("_P") > 0, term)).alias("pr_auc"), F.max("_P").alias("_P")).select(
        F.when(F.col("_P") > 0, F.coalesce("pr_auc", F.lit(0.0))).alias("pr_auc")
    )


def roc_auc(df: DataFrame, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Probability that a late row outscores an on-time one, ties counting half; NULL with one class."""
    c = _curve(df, label, score)
    wins = F.col("_pos").cast("double") * (F.col("_N") - F.col("fp") + 0.5 * F.col("_neg"))
    return c.agg(F.sum(wins).alias("_w"), F.max("_P").alias("_P"), F.max("_N").alias("_N")).select(
        F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_w") / F.col("_P") / F.col("_N")).alias("roc_auc")
    )


def brier_score(df: DataFrame, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Mean squared difference between score and outcome; NULL without rows."""
    return df.agg(F.avg(F.pow(F.col(score) - F.col(label).cast("double"), 2)).alias("brier"))


def threshold_f1_accuracy(df: DataFrame, threshold: float = 0.5, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Confusion counts, F1 and accuracy when alerting at score >= threshold."""
    return _confusion(df, F.lit(float(threshold)), label, score)


def _confusion(df: DataFrame, t, label: str, score: str) -> DataFrame:
    y, p = F.col(label).cast("int"), (F.col(score) >= t)
    agg = df.agg(
        F.count_if((y == 1) & p).alias("tp"), F.count_if((y == 0) & p).alias("fp"),
        F.count_if((y == 1) & ~p).alias("fn"), F.count_if((y == 0) & ~p).alias("tn"),
        F.count(F.lit(1)).alias("_rows"),
    )
    den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return agg.select(
        t.cast("double").alias("threshold"), "tp", "fp", "fn", "tn",
        F.when(den > 0, 2 * F.col("tp") / den).otherwise(F.lit(0.0)).alias("f1"),
        F.when(F.col("_rows") > 0, (F.col("tp") + F.col("tn")) / F.col("_rows")).alias("accuracy"),
    )


def classifier_metrics(df: DataFrame, threshold: float | None = None, label: str = LABEL,
                       score: str = SCORE) -> DataFrame:
    """PR-AUC, ROC-AUC, Brier, F1, threshold and accuracy in one row.

    Without a threshold, the best-F1 threshold on the same rows is used.
    The curve is built once; PR-AUC, ROC-AUC and the best threshold come
    from one aggregate over it, and the confusion counts and Brier score
    from one pass over the rows.
    """
    c = _curve(df, label, score)
    pr = F.col("tp") / (F.col("tp") + F.col("fp"))
    f1 = F.when(F.col("tp") == 0, F.lit(0.0)).otherwise(2 * F.col("tp") / (F.col("tp") + F.col("fp") + F.col("_P")))
    summary = c.agg(
        F.sum(F.when(F.col("_P") > 0, F.col("_pos") / F.col("_P") * pr)).alias("_ap"),
        F.sum(F.col("_pos").cast("double") * (F.col("_N") - F.col("fp") + 0.5 * F.col("_neg"))).alias("_w"),
        F.max("_P").alias("_P"), F.max("_N").alias("_N"),
        F.max_by(F.col("threshold"), F.struct(f1, -F.col("threshold"))).alias("_best"),
    ).first()
    if threshold is None:
        threshold = summary["_best"]
    p_all, n_all = summary["_P"] or 0, summary["_N"] or 0
    pr_auc = summary["_ap"] if p_all > 0 else None
    auc = summary["_w"] / (p_all * n_all) if p_all > 0 and n_all > 0 else None
    conf = _confusion(df, F.lit(threshold).cast("double"), label, score).first()
    brier = brier_score(df, label, score).first()["brier"]
    schema = "pr_auc double, roc_auc double, brier double, f1 double, threshold double, accuracy double"
    values = [(pr_auc, auc, brier, conf["f1"], None if threshold is None else float(threshold), conf["accuracy"])]
    return df.sparkSession.createDataFrame(values, schema)


def operating_threshold(df: DataFrame, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Best-F1 threshold on these rows, or 0.5 when they hold fewer than two classes."""
    value, single = operating_threshold_value(df, label, score)
    return df.sparkSession.range(1).select(
        F.lit(value).cast("double").alias("threshold"), F.lit(single).alias("single_class")
    )


def operating_threshold_value(df: DataFrame, label: str = LABEL, score: str = SCORE) -> tuple[float, bool]:
    """The operating threshold and whether the rows held a single class."""
    classes = df.agg(F.count_distinct(F.col(label)).alias("_k")).first()["_k"]
    if classes < 2:
        return 0.5, True
    return float(best_f1_threshold(df, label, score).first()["threshold"]), False


def calibration_curve(df: DataFrame, n_bins: int = 10, label: str = LABEL, score: str = SCORE,
                      group: str | None = None) -> DataFrame:
    """Mean score and observed late rate per quantile bin of the score (right-closed, first bin closed).

    With ``group`` (e.g. a model name), one curve per group.
    """
    g = F.col(group) if group else F.lit("_all")
    long = df.where(F.col(score).isNotNull()).select(
        g.alias("feature"), F.col(score).cast("double").alias("value"), F.col(label).cast("double").alias("_y")
    )
    probs = [k / n_bins for k in range(n_bins + 1)]
    edges = exact_quantiles(long, probs).groupBy("feature").agg(
        F.array_sort(F.array_distinct(F.collect_list("q"))).alias("_edges")
    ).where(F.size("_edges") >= 2)
    binned = long.join(F.broadcast(edges), "feature").select(
        "feature", "value", "_y", F.greatest(F.lit(1), F.size(F.filter("_edges", lambda e: e < F.col("value")))).alias("bin")
    )
    out = binned.groupBy("feature", "bin").agg(
        F.avg("value").alias("mean_score"), F.avg("_y").alias("observed_rate"), F.count(F.lit(1)).alias("n")
    )
    cols = ([F.col("feature").alias(group)] if group else []) + [
        F.col("bin").cast("int").alias("bin"), "mean_score", "observed_rate", "n"
    ]
    return out.select(*cols)
