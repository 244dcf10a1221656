"""Learner settings and class weights.

``GBTSettings`` carries the boosting parameters; the named presets keep the
standard settings of each candidate as defaults. Trees are grown depth-wise
on first-order gradients (:mod:`orderlens.models.boosting`), so these promise
the same interface and comparable ranking, not identical scores to other
boosting libraries.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEIGHT = "_weight"


@dataclass(frozen=True)
class GBTSettings:
    trees: int = 500
    learning_rate: float = 0.05
    max_depth: int = 4
    subsample: float = 0.8
    feature_fraction: float = 0.8
    max_bins: int = 32
    seed: int = 42

    def with_trees(self, trees: int) -> "GBTSettings":
        return replace(self, trees=trees)


# The production learner: 500 trees, rate 0.05, depth 4, 0.8 of rows and of features per tree.
WEIGHTED_GBT = GBTSettings()
# Benchmark candidate with at most 31 leaves per tree: depth 5 grows at most 32 leaves, so depth 4
# (16 leaves) is the deepest full tree within 31.
LEAFWISE_GBT = GBTSettings(trees=500, learning_rate=0.05, max_depth=4, subsample=1.0, feature_fraction=1.0)
# Benchmark candidate: 300 trees at rate 0.1 on features binned into at most 255 bins.
HISTOGRAM_GBT = GBTSettings(trees=300, learning_rate=0.1, max_depth=6, subsample=1.0, feature_fraction=1.0,
                            max_bins=255)


def class_weights(df: DataFrame, label: str = "late") -> DataFrame:
    """Negatives, positives, the negative-to-positive ratio and balanced class weights, one row."""
    y = F.col(label).cast("int")
    agg = df.agg(F.count_if(y == 0).alias("negatives"), F.count_if(y == 1).alias("positives"),
                 F.count(F.lit(1)).alias("_n"))
    n, neg, pos = F.col("_n").cast("double"), F.col("negatives"), F.col("positives")
    return agg.select(
        "negatives", "positives",
        F.when(pos > 0, neg / pos).otherwise(F.lit(1.0)).alias("scale_pos_weight"),
        F.when(neg > 0, n / (2 * neg)).alias("balanced_weight_0"),
        F.when(pos > 0, n / (2 * pos)).alias("balanced_weight_1"),
    )


def with_weights(df: DataFrame, weight_0: float, weight_1: float, label: str = "late") -> DataFrame:
    """Add the label as double and a per-row class weight."""
    y = F.col(label).cast("int")
    return df.withColumn("_label", y.cast("double")).withColumn(
        WEIGHT, F.when(y == 1, F.lit(float(weight_1))).otherwise(F.lit(float(weight_0)))
    )


def logistic_classifier(n_weighted: float, features: str = "features", max_iter: int = 2000) -> LogisticRegression:
    """L2 logistic regression minimising sum_i w_i logloss_i + 0.5 |beta|^2 (intercept unpenalised).

    MLlib minimises the weight-averaged loss plus regParam / 2 |beta|^2, so
    regParam = 1 / sum(w) gives the same minimiser.
    """
    return LogisticRegression(
        featuresCol=features, labelCol="_label", weightCol=WEIGHT, maxIter=max_iter, regParam=1.0 / n_weighted,
        elasticNetParam=0.0, standardization=False, fitIntercept=True, tol=1e-12,
    )
