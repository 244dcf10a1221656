"""Training of the production late-delivery model and of the benchmark candidates.

The production recipe: split the modelling table chronologically (earlier
80% fits, later 20% picks the threshold, no refit); fit weighted boosted
trees with cross-fitted isotonic calibration on the earlier part; choose the
best-F1 threshold on the later part. If either part holds a single class,
fit uncalibrated trees on all rows and alert at 0.5.

Cross-fitting: each class's fit rows, in time order, are cut into five
contiguous fifths. Fold k fits preprocessing and trees on the other folds
and an isotonic map from score to observed late rate on fold k, unweighted.
The folds are independent Spark jobs and are fitted concurrently.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.models.boosting import fit_boosted_trees
from orderlens.models.bundle import Member, RiskBundle
from orderlens.models.learners import WEIGHTED_GBT, GBTSettings, logistic_classifier, with_weights
from orderlens.models.preprocessing import fit_preprocessor
from orderlens.operators.ordered import with_running_totals
from orderlens.plans import metrics as M
from orderlens.plans import splits as SP
from orderlens.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from orderlens.session import materialize

FOLD = "_fold"
EARLIER = "_earlier_in_class"


@dataclass(frozen=True)
class TrainingSettings:
    gbt: GBTSettings = WEIGHTED_GBT
    folds: int = 5
    holdout_frac: float = 0.2
    min_frequency: int = 20
    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES
    parallel_folds: int = 5


def _class_counts(df: DataFrame) -> tuple[int, int]:
    row = df.agg(F.count_if(F.col("late") == 0).alias("n0"), F.count_if(F.col("late") == 1).alias("n1")).first()
    return int(row["n0"]), int(row["n1"])


ROWS_PER_TASK = 200_000


def laid_out_for_training(data: DataFrame, rows: int, key: str = "order_id") -> DataFrame:
    """Deal the design rows by ``key`` into parts of about ``ROWS_PER_TASK`` rows, each in key order.

    Logistic regression adds up rounded numbers by part and position. This
    layout follows from the rows alone, so the same rows give the same model
    whatever the number of cores, files or shuffle partitions.
    """
    return data.repartition(max(1, -(-rows // ROWS_PER_TASK)), key).sortWithinPartitions(key, *_plain_columns(data, key))


def _plain_columns(data: DataFrame, key: str) -> list[str]:
    """Columns that order rows of one key (vectors cannot be sorted by)."""
    return [f.name for f in data.schema.fields if f.name != key and not isinstance(f.dataType, VectorUDT)]


def fit_member(train: DataFrame, settings: TrainingSettings, weight_1: float, side_by_side: int = 1) -> Member:
    """Fit preprocessing and weighted boosted trees on ``train`` (late rows weigh ``weight_1``)."""
    prep = fit_preprocessor(train, settings.numeric, settings.categorical, settings.min_frequency)
    n0, n1 = _class_counts(train)
    return Member(prep, fit_boosted_trees(train, n0 + n1, prep, settings.gbt, 1.0, weight_1, side_by_side=side_by_side))


def stratified_folds(df: DataFrame, folds: int, time: str = "order_purchase_timestamp", key: str = "order_id") -> DataFrame:
    """Add ``_fold``: each class's rows in time order cut into ``folds`` contiguous parts."""
    pos = with_running_totals(df, ["late", time, key], position="_p")
    counts = df.groupBy("late").agg(F.count(F.lit(1)).alias("_cn"))
    # Two rows (one per class): the class start is the count of the classes sorting before it.
    starts = counts.select(
        "late", "_cn",
        F.coalesce(F.sum("_cn").over(Window.orderBy("late").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"),
    )
    joined = pos.join(F.broadcast(starts), "late")
    return joined.select(*df.columns, _fold_of(F.col("_p") - F.col("_start"), F.col("_cn"), folds))


def _fold_of(place: Column, rows: Column, folds: int) -> Column:
    """The fold of the row at a 0-based place among the ``rows`` of its class."""
    return F.floor(place * folds / rows).cast("int").alias(FOLD)


def _fit_fold(data: DataFrame, k: int, settings: TrainingSettings, weight_1: float) -> Member:
    workers = max(1, min(settings.parallel_folds, settings.folds))
    member = fit_member(data.where(F.col(FOLD) != k), settings, weight_1, workers)
    held = member.raw_probability(data.where(F.col(FOLD) == k), "_score").select(
        "_score", F.col("late").cast("double").alias("_y")
    )
    # Rows of one score share one value on the curve, so their mean and number say all the fit needs.
    points = held.groupBy("_score").agg(F.avg("_y").alias("_y"), F.count("_y").cast("double").alias("_n"))
    iso = IsotonicRegression(featuresCol="_score", labelCol="_y", weightCol="_n", isotonic=True).fit(points)
    return Member(member.prep, member.model, iso)


def fit_calibrated(fit_rows: DataFrame, settings: TrainingSettings = TrainingSettings()) -> list[Member]:
    """Cross-fitted isotonic calibration of weighted boosted trees: one member per fold.

    Rows that have no ``_fold`` yet get that of :func:`stratified_folds`.
    """
    n0, n1 = _class_counts(fit_rows)
    weight_1 = n0 / n1 if n1 > 0 else 1.0
    data = fit_rows if FOLD in fit_rows.columns else materialize(stratified_folds(fit_rows, settings.folds))
    workers = max(1, min(settings.parallel_folds, settings.folds))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(_fit_fold, data, k, settings, weight_1) for k in range(settings.folds)]
        return [f.result() for f in futures]


def train_risk_model(dataset: DataFrame, settings: TrainingSettings = TrainingSettings()) -> RiskBundle:
    """Train the production bundle on the modelling table (see the module docstring)."""
    # The fit rows are the earliest, so their places in their class also deal them to the folds: one sort does for both.
    split = materialize(SP.with_time_split(dataset, settings.holdout_frac, earlier_in_class=EARLIER))
    fit_rows = split.where(F.col("split") == "train").drop("split")
    holdout = split.where(F.col("split") == "test").drop("split", EARLIER)
    f0, f1 = _class_counts(fit_rows)
    h0, h1 = _class_counts(holdout)
    if min(f0, f1, h0, h1) == 0:
        everything = split.drop("split", EARLIER)
        n0, n1 = f0 + h0, f1 + h1
        member = fit_member(everything, settings, n0 / n1 if n1 > 0 else 1.0)
        return RiskBundle("gbt_weighted", 0.5, False, [member],
                          {"n_fit": n0 + n1, "n_holdout": n0 + n1, "trees": settings.gbt.trees})
    members = fit_calibrated(fit_rows.select(*dataset.columns, _fold_of(F.col(EARLIER), F.when(F.col("late") == 1, f1).otherwise(f0),
                                                                        settings.folds)), settings)
    bundle = RiskBundle("gbt_weighted_isotonic", 0.5, True, members,
                        {"n_fit": f0 + f1, "n_holdout": h0 + h1, "trees": settings.gbt.trees, "folds": settings.folds})
    # Written, as the threshold takes several passes over the scores.
    scored = materialize(bundle.score(holdout, "score", None).select("late", "score"), "scores")
    bundle.threshold, _ = M.operating_threshold_value(scored)
    return bundle


def fit_candidate(train: DataFrame, gbt: GBTSettings | None, weights: tuple[float, float],
                  settings: TrainingSettings = TrainingSettings(), scale_numeric: bool = False,
                  categorical: tuple[str, ...] | None = None, side_by_side: int = 1) -> Member:
    """Fit one uncalibrated candidate: boosted trees when ``gbt`` is given, else logistic regression."""
    cats = settings.categorical if categorical is None else categorical
    prep = fit_preprocessor(train, settings.numeric, cats, settings.min_frequency, scale_numeric=scale_numeric)
    n0, n1 = _class_counts(train)
    if gbt is not None:
        return Member(prep, fit_boosted_trees(train, n0 + n1, prep, gbt, *weights, side_by_side=side_by_side))
    data = laid_out_for_training(with_weights(prep.transform(train), weights[0], weights[1]), n0 + n1)
    n_weighted = data.agg(F.sum("_weight")).first()[0]
    return Member(prep, logistic_classifier(float(n_weighted), prep.output_col).fit(data))
