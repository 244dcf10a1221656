"""Every job as ``job(spark, folder)``: read the export in ``folder`` and return a DataFrame.

These are the entry points a scheduler or notebook calls. Each one loads
the raw tables lazily (only the columns and tables it needs are scanned)
and hands them to the DataFrame-level function of the same name.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.models import bundle as B
from orderlens.models import learners as L
from orderlens.models import training as TR
from orderlens.models import workflows as WF
from orderlens.plans import analytics as A
from orderlens.plans import audit as AU
from orderlens.plans import buyers as BU
from orderlens.plans import cities as CI
from orderlens.plans import deliveries as DE
from orderlens.plans import drift as DR
from orderlens.plans import metrics as M
from orderlens.plans import features as FE
from orderlens.plans import profiling as P
from orderlens.plans import splits as SP
from orderlens.schemas import CATEGORICAL_FEATURES, EXPLORATION_CATEGORICAL, EXPLORATION_NUMERIC, NUMERIC_FEATURES
from orderlens.session import files_version, materialize, new_run_dir, path_exists, shared_dir
from orderlens.sources.tables import TableBundle, ingest_raw_tables as _ingest, load_tables

ORDER_TABLES = ("shop_orders", "order_customers")
MODEL_TABLES = ("shop_orders", "order_customers", "order_items", "order_payments", "products", "sellers",
                "geolocation")
EXPLORATION_TABLES = MODEL_TABLES + ("category_translation",)
CATEGORY_TABLES = ("order_items", "products", "category_translation", "order_reviews")


_lock = threading.Lock()
_cache: dict = {}


def _cached(key: tuple, make):
    """Compute ``make()`` once per key in this process (written tables, fitted models)."""
    with _lock:
        if key in _cache:
            return _cache[key]
    value = make()
    with _lock:
        _cache[key] = value
    return value


def _key(spark: SparkSession, folder: str, what: str) -> tuple:
    """Names what was made from ``folder`` in this application; changed files or settings give another key."""
    return (spark.sparkContext.applicationId, folder.rstrip("/"), files_version(spark, folder, EXPLORATION_TABLES),
            what, _trees(spark))


def _t(spark: SparkSession, folder: str, names) -> TableBundle:
    return load_tables(spark, folder, tuple(names))


# ---------------------------------------------------------------- sources


def ingest_raw_tables(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Read the nine tables with declared schemas, write them typed, and report row counts.

    Without ``out_folder`` the typed tables go to a fresh folder under the
    session's shared checkpoint folder.
    """
    if out_folder is None:
        from orderlens.session import new_run_dir

        out_folder = new_run_dir(spark, "typed-tables")
    return _ingest(spark, folder, out_folder)


# ---------------------------------------------------------------- features


def late_label(spark: SparkSession, folder: str) -> DataFrame:
    return FE.late_label(_t(spark, folder, ["shop_orders"]).shop_orders).select(
        "order_id", "order_purchase_timestamp", "late"
    )


def purchase_time_features(spark: SparkSession, folder: str) -> DataFrame:
    return FE.purchase_time_features(_t(spark, folder, ["shop_orders"]).shop_orders)


def order_item_features(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder, ["order_items", "products"])
    return FE.order_item_features(t.order_items, t.products)


def order_item_features_extended(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder, ["order_items", "products", "category_translation"])
    return FE.order_item_features_extended(t.order_items, t.products, t.category_translation)


def primary_seller(spark: SparkSession, folder: str) -> DataFrame:
    return FE.primary_seller(_t(spark, folder, ["order_items"]).order_items)


def payment_features(spark: SparkSession, folder: str) -> DataFrame:
    return FE.payment_features(_t(spark, folder, ["order_payments"]).order_payments)


def dominant_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    return FE.dominant_payment_type(_t(spark, folder, ["order_payments"]).order_payments)


def zip_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return FE.zip_centroids(_t(spark, folder, ["geolocation"]).geolocation)


def geo_distance(spark: SparkSession, folder: str) -> DataFrame:
    return FE.geo_distance(_t(spark, folder, ["shop_orders", "order_customers", "order_items", "sellers",
                                             "geolocation"]))


def product_categories(spark: SparkSession, folder: str, fallback: str | None = "unknown") -> DataFrame:
    t = _t(spark, folder, ["products", "category_translation"])
    return FE.product_categories(t.products, t.category_translation, fallback)


def primary_product_category(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder, ["order_items", "products", "category_translation"])
    return FE.primary_product_category(t.order_items, t.products, t.category_translation)


def build_delivery_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write the modelling table under the shared folder and return it."""
    return _write_dataset(_key(spark, folder, "delivery-table"),
                          FE.build_delivery_dataset(_t(spark, folder, MODEL_TABLES)), "delivery")


def build_exploration_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write the profiling table under the shared folder and return it."""
    return _write_dataset(_key(spark, folder, "exploration-table"),
                          FE.build_exploration_dataset(_t(spark, folder, EXPLORATION_TABLES)), "exploration")


def _write_dataset(key: tuple, rows: DataFrame, name: str) -> DataFrame:
    written = materialize(rows, name)
    with _lock:
        _cache[key] = written
    return written


# ---------------------------------------------------------------- analytics


def order_overview(spark: SparkSession, folder: str) -> DataFrame:
    return A.order_overview(_t(spark, folder, ORDER_TABLES))


def category_rating(spark: SparkSession, folder: str) -> DataFrame:
    return A.category_rating(_t(spark, folder, CATEGORY_TABLES))


def category_stats(spark: SparkSession, folder: str) -> DataFrame:
    return A.category_stats(_t(spark, folder, CATEGORY_TABLES))


def gmv_totals(spark: SparkSession, folder: str) -> DataFrame:
    return A.gmv_totals(_t(spark, folder, CATEGORY_TABLES))


def category_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return A.category_ranks(_t(spark, folder, CATEGORY_TABLES))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_categories(_t(spark, folder, CATEGORY_TABLES))


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    return A.repeat_purchase_rate(_t(spark, folder, ORDER_TABLES))


def orders_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    return A.orders_per_customer(_t(spark, folder, ORDER_TABLES))


def purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return A.purchase_gaps(_t(spark, folder, ORDER_TABLES))


def purchase_gap_stats(spark: SparkSession, folder: str) -> DataFrame:
    return A.purchase_gap_stats(_t(spark, folder, ORDER_TABLES))


def purchase_gap_stats_positive(spark: SparkSession, folder: str) -> DataFrame:
    return A.purchase_gap_stats_positive(_t(spark, folder, ORDER_TABLES))


def purchase_gap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return A.purchase_gap_histogram(_t(spark, folder, ORDER_TABLES))


def open_order_ageing(spark: SparkSession, folder: str) -> DataFrame:
    return A.open_order_ageing(_t(spark, folder, ["shop_orders"]))


def order_status_share(spark: SparkSession, folder: str) -> DataFrame:
    return A.order_status_share(_t(spark, folder, ["shop_orders"]))


def review_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return A.review_score_distribution(_t(spark, folder, ["order_reviews"]))


def late_review_impact(spark: SparkSession, folder: str) -> DataFrame:
    return A.late_review_impact(_t(spark, folder, ["shop_orders", "order_reviews"]))


def review_delay_regression(spark: SparkSession, folder: str) -> DataFrame:
    return A.review_delay_regression(_t(spark, folder, ["shop_orders", "order_reviews"]))


def review_by_eta_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return A.review_by_eta_bucket(_t(spark, folder, ["shop_orders", "order_reviews"]))


# ---------------------------------------------------------------- profiling



def delivery_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The written modelling table; written again only when the files in ``folder`` have changed."""
    return _cached(_key(spark, folder, "delivery-table"), lambda: build_delivery_dataset(spark, folder))


def exploration_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The written profiling table; written again only when the files in ``folder`` have changed."""
    return _cached(_key(spark, folder, "exploration-table"), lambda: build_exploration_dataset(spark, folder))


def customer_state_late_rate(spark: SparkSession, folder: str, min_n: int = 100) -> DataFrame:
    t = _t(spark, folder, ORDER_TABLES)
    rows = FE.late_label(t.shop_orders).join(
        t.order_customers.select("customer_id", "customer_state"), "customer_id", "left"
    )
    lift = P.categorical_lift(rows, ["customer_state"], "late", min_n)
    return lift.select(F.col("category").alias("customer_state"), "orders", "late_rate", "lift_vs_base")


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return P.class_balance(exploration_dataset(spark, folder))


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    return P.dataset_summary(delivery_dataset(spark, folder))


def missingness(spark: SparkSession, folder: str) -> DataFrame:
    return P.missingness(exploration_dataset(spark, folder), EXPLORATION_NUMERIC + EXPLORATION_CATEGORICAL)


def describe_features(spark: SparkSession, folder: str) -> DataFrame:
    return P.describe_features(exploration_dataset(spark, folder), EXPLORATION_NUMERIC)


def approx_describe_features(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_describe_features(exploration_dataset(spark, folder), EXPLORATION_NUMERIC)


def clipped_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return P.clipped_histograms(exploration_dataset(spark, folder), EXPLORATION_NUMERIC)


def decile_target_rate(spark: SparkSession, folder: str) -> DataFrame:
    return P.decile_target_rate(exploration_dataset(spark, folder), EXPLORATION_NUMERIC)


def approx_decile_target_rate(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_decile_target_rate(exploration_dataset(spark, folder), EXPLORATION_NUMERIC)


def target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return P.target_correlation(exploration_dataset(spark, folder), EXPLORATION_NUMERIC)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return P.correlation_matrix(exploration_dataset(spark, folder), EXPLORATION_NUMERIC)


def categorical_lift(spark: SparkSession, folder: str, min_n: int = 100) -> DataFrame:
    return P.categorical_lift(exploration_dataset(spark, folder), EXPLORATION_CATEGORICAL, "late", min_n)


def riskiest_levels(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    return P.riskiest_levels(categorical_lift(spark, folder), n)


def monthly_late_rate(spark: SparkSession, folder: str) -> DataFrame:
    return P.monthly_late_rate(delivery_dataset(spark, folder))


def most_frequent_customer(spark: SparkSession, folder: str) -> DataFrame:
    return P.most_frequent_customer(delivery_dataset(spark, folder))


def _train_part_three_way(spark: SparkSession, folder: str) -> DataFrame:
    return SP.with_three_way_split(delivery_dataset(spark, folder)).where(F.col("split") == "train")


def encoded_width(spark: SparkSession, folder: str) -> DataFrame:
    return P.encoded_width(_train_part_three_way(spark, folder), CATEGORICAL_FEATURES)


def cramers_v(spark: SparkSession, folder: str) -> DataFrame:
    return P.cramers_v(_train_part_three_way(spark, folder), CATEGORICAL_FEATURES)


def categorical_selection(spark: SparkSession, folder: str) -> DataFrame:
    return P.categorical_selection(materialize(_train_part_three_way(spark, folder)), CATEGORICAL_FEATURES)


# ---------------------------------------------------------------- splits


def time_split(spark: SparkSession, folder: str, test_frac: float = 0.2) -> DataFrame:
    return SP.with_time_split(delivery_dataset(spark, folder), test_frac).select(
        "order_id", "order_purchase_timestamp", "split"
    )


def three_way_split(spark: SparkSession, folder: str, valid_frac: float = 0.2, test_frac: float = 0.2) -> DataFrame:
    return SP.with_three_way_split(delivery_dataset(spark, folder), valid_frac, test_frac).select(
        "order_id", "order_purchase_timestamp", "split"
    )


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    return SP.split_summary(SP.with_three_way_split(delivery_dataset(spark, folder)))


# ---------------------------------------------------------------- models

def _trees(spark: SparkSession) -> int | None:
    """Trees per boosted model where ``spark.orderlens.gbt.trees`` asks for other than the production settings."""
    trees = spark.conf.get("spark.orderlens.gbt.trees", None)
    return int(trees) if trees else None


def _settings(spark: SparkSession) -> TR.TrainingSettings:
    trees = _trees(spark)
    return TR.TrainingSettings(gbt=L.WEIGHTED_GBT.with_trees(trees) if trees else L.WEIGHTED_GBT)


def default_bundle_path(spark: SparkSession, folder: str, tag: str = "production") -> str:
    """Where the entry points keep the bundle trained on the present files of ``folder`` (under the shared folder)."""
    source = (folder.rstrip("/"), files_version(spark, folder, MODEL_TABLES), tag, _settings(spark), B.VERSION)
    digest = hashlib.sha1(repr(source).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/orderlens/bundles/{tag}-{digest}"


def load_or_train_bundle(spark: SparkSession, folder: str, path: str | None = None,
                         retrain: bool = False) -> tuple[B.RiskBundle, str]:
    """Load the bundle at ``path`` unless ``retrain``; otherwise train on ``folder`` and save it there.

    A path holding something other than a bundle is an error and is left untouched.
    """
    path = path or default_bundle_path(spark, folder)
    started = path_exists(spark, path) and not B.is_unfinished(spark, path)
    if not retrain and started:
        return B.load_bundle(spark, path), "loaded"
    if started and not B.is_bundle(spark, path):
        raise ValueError(f"{path} exists and is not a model bundle; nothing was overwritten")
    bundle = TR.train_risk_model(delivery_dataset(spark, folder), _settings(spark))
    bundle.save(spark, path)
    return bundle, "trained"


def production_bundle(spark: SparkSession, folder: str) -> B.RiskBundle:
    return _cached(_key(spark, folder, "bundle"), lambda: load_or_train_bundle(spark, folder)[0])


def train_risk_model(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Train the production bundle on ``folder``, save it, and report name, threshold and part sizes."""
    bundle, _ = load_or_train_bundle(spark, folder, path, retrain=True)
    with _lock:
        _cache[_key(spark, folder, "bundle")] = bundle
    return spark.range(1).select(
        F.lit(bundle.model_name).alias("model_name"), F.lit(bundle.calibrated).alias("calibrated"),
        F.lit(float(bundle.threshold)).alias("threshold"),
        F.lit(int(bundle.info["n_fit"])).cast("bigint").alias("n_fit"),
        F.lit(int(bundle.info["n_holdout"])).cast("bigint").alias("n_holdout"),
    )


def load_or_train_model(spark: SparkSession, folder: str, path: str | None = None, retrain: bool = False) -> DataFrame:
    """Reuse the saved bundle, or train and save one; report where it came from."""
    bundle, source = load_or_train_bundle(spark, folder, path, retrain)
    return spark.range(1).select(
        F.lit(source).alias("source"), F.lit(bundle.model_name).alias("model_name"),
        F.lit(float(bundle.threshold)).alias("threshold"),
    )


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    out = new_run_dir(spark, name)
    df.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def score_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Score every delivered order with the stored bundle and write the scored table."""
    scored = WF.score_orders(production_bundle(spark, folder), delivery_dataset(spark, folder))
    return _written(spark, scored, "scored-orders")


def score_customer_top_risk(spark: SparkSession, folder: str, customer_unique_id: str | None = None,
                            top_k: int = 5) -> DataFrame:
    """One person's riskiest delivered orders; by default the person with the most delivered orders.

    Only that person's orders, lines and payments are built into features.
    """
    if top_k < 1:
        raise ValueError(f"top_k must be at least 1, got {top_k}")
    t = _t(spark, folder, MODEL_TABLES)
    if customer_unique_id is None:
        labelled = FE.late_label(t.shop_orders).join(
            t.order_customers.select("customer_id", "customer_unique_id"), "customer_id", "left")
        row = P.most_frequent_customer(labelled, min_orders=1).first()
        customer_unique_id = "" if row is None else row["customer_unique_id"]
    data = FE.build_delivery_dataset(FE.restrict_to_person(t, customer_unique_id))
    return WF.customer_top_risk(production_bundle(spark, folder), data, customer_unique_id, top_k)


def all_customers_top_risk(spark: SparkSession, folder: str, top_k: int = 5) -> DataFrame:
    """Every person's riskiest delivered orders, written as a table."""
    ranked = WF.all_customers_top_risk(production_bundle(spark, folder), delivery_dataset(spark, folder), top_k)
    return _written(spark, ranked, "customer-top-risk")


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the production bundle to a fresh folder, load it back and compare scores row by row."""
    bundle = production_bundle(spark, folder)
    path = bundle.save(spark, new_run_dir(spark, "roundtrip") + "/bundle")
    loaded = B.load_bundle(spark, path)
    data = delivery_dataset(spark, folder)
    before = bundle.score(data, "risk_before", None).select("order_id", "risk_before")
    after = loaded.score(data, "risk_after", None).select("order_id", "risk_after")
    return before.join(after, "order_id").select(
        "order_id", "risk_before", "risk_after",
        F.lit(loaded.model_name == bundle.model_name).alias("same_name"),
        F.lit(loaded.threshold == bundle.threshold).alias("same_threshold"),
    )


def _two_way(spark: SparkSession, folder: str) -> DataFrame:
    return _cached(_key(spark, folder, "time-parts"),
                   lambda: materialize(SP.with_time_split(delivery_dataset(spark, folder), 0.2)))


def _time_parts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    split = _two_way(spark, folder)
    return split.where(F.col("split") == "train").drop("split"), split.where(F.col("split") == "test").drop("split")


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return L.class_weights(_time_parts(spark, folder)[0])


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    from orderlens.models.preprocessing import fit_medians
    from orderlens.schemas import NUMERIC_FEATURES

    return fit_medians(_time_parts(spark, folder)[0], NUMERIC_FEATURES)


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    from orderlens.models.preprocessing import fit_modes

    return fit_modes(_time_parts(spark, folder)[0], CATEGORICAL_FEATURES)


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    from orderlens.models.preprocessing import fit_modes, fit_one_hot

    train = _time_parts(spark, folder)[0]
    modes = {r["feature"]: r["mode"] for r in fit_modes(train, CATEGORICAL_FEATURES).collect()}
    filled = train.select(*[F.coalesce(F.col(c), F.lit(modes.get(c))).alias(c) for c in CATEGORICAL_FEATURES])
    return fit_one_hot(filled, CATEGORICAL_FEATURES)


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    from orderlens.models.preprocessing import fit_medians, fit_standardizer
    from orderlens.schemas import NUMERIC_FEATURES

    train = _time_parts(spark, folder)[0]
    medians = {r["feature"]: r["median"] for r in fit_medians(train, NUMERIC_FEATURES).collect()}
    kept = [c for c in NUMERIC_FEATURES if c in medians]
    filled = train.select(*[F.coalesce(F.col(c), F.lit(float(medians[c]))).alias(c) for c in kept])
    return fit_standardizer(filled, kept)


def boosted_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted boosted trees fitted on the earlier 80% and scored on the later 20%."""
    train, test = _time_parts(spark, folder)
    ratio = L.class_weights(train).first()["scale_pos_weight"]
    member = TR.fit_member(train, _settings(spark), float(ratio))
    return member.probability(test, B.RISK).select("order_id", "late", B.RISK)


def isotonic_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-fitted isotonic calibration fitted on the earlier 80%, scored on the later 20%."""
    bundle = production_bundle(spark, folder)
    train, test = _time_parts(spark, folder)
    if not bundle.calibrated:
        bundle = B.RiskBundle("gbt_weighted_isotonic", 0.5, True, TR.fit_calibrated(train, _settings(spark)))
    return bundle.score(test, B.RISK, None).select("order_id", "late", B.RISK)


def holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Train the production recipe on the earlier 80% and report six metrics on the later 20%."""
    train, test = _time_parts(spark, folder)
    bundle = _cached(_key(spark, folder, "holdout"), lambda: TR.train_risk_model(train, _settings(spark)))
    scored = materialize(bundle.score(test, "score", None))
    metrics = M.classifier_metrics(scored, threshold=bundle.threshold)
    return metrics.select("pr_auc", "roc_auc", "brier", "f1", "accuracy", "threshold",
                          F.lit(scored.count()).cast("bigint").alias("n_test"))


def _three_way(spark: SparkSession, folder: str) -> DataFrame:
    return _cached(_key(spark, folder, "three-way"),
                   lambda: materialize(SP.with_three_way_split(delivery_dataset(spark, folder))))


def _benchmark(spark: SparkSession, folder: str) -> WF.FittedCandidates:
    settings = WF.BenchmarkSettings().with_trees(_trees(spark))
    return _cached(_key(spark, folder, "benchmark"), lambda: WF.fit_benchmark(_three_way(spark, folder), settings))


def _test_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _cached(_key(spark, folder, "test-scores"),
                   lambda: WF.candidate_scores(_three_way(spark, folder), _benchmark(spark, folder)))


def model_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return WF.model_benchmark(_test_scores(spark, folder), _benchmark(spark, folder))


def prediction_table(spark: SparkSession, folder: str) -> DataFrame:
    return WF.prediction_table(_test_scores(spark, folder), _benchmark(spark, folder))


def prediction_summary(spark: SparkSession, folder: str) -> DataFrame:
    return WF.prediction_summary(prediction_table(spark, folder))


def _candidate_scores(spark: SparkSession, folder: str, name: str) -> DataFrame:
    scores = _test_scores(spark, folder).where(F.col("model") == name)
    return scores.select("order_id", "late", F.col("score").alias(B.RISK))


def logistic_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return _candidate_scores(spark, folder, "logistic_baseline")


def gbt_leafwise_preset(spark: SparkSession, folder: str) -> DataFrame:
    return _candidate_scores(spark, folder, "gbt_leafwise")


def gbt_histogram_preset(spark: SparkSession, folder: str) -> DataFrame:
    return _candidate_scores(spark, folder, "gbt_histogram")


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    return WF.logistic_coefficients(_benchmark(spark, folder).members["logistic_baseline"], spark)


# ---------------------------------------------------------------- reports


def marketplace_analytics_report(spark: SparkSession, folder: str) -> DataFrame:
    from orderlens.plans.reports import marketplace_analytics_report as report

    return report(_t(spark, folder, ORDER_TABLES + ("order_items", "order_reviews", "products", "category_translation")))


def feature_exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    from orderlens.plans.reports import feature_exploration_report as report

    return report(exploration_dataset(spark, folder))


def seller_late_rate(spark: SparkSession, folder: str, min_n: int = 30) -> DataFrame:
    return A.seller_late_rate(_t(spark, folder, ["shop_orders", "order_items"]), min_n)


def delivery_time_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return A.delivery_time_by_state(_t(spark, folder, ORDER_TABLES))


def payment_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return A.payment_mix_by_month(_t(spark, folder, ["shop_orders", "order_payments"]))


# ---------------------------------------------------------------- operations


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far features and late rate moved from the training period to the latest orders."""
    return DR.feature_drift(_two_way(spark, folder), ("late", *NUMERIC_FEATURES), CATEGORICAL_FEATURES)


def score_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Score the orders still on their way with the stored bundle and write the scored table, riskiest first."""
    t = _t(spark, folder, MODEL_TABLES)
    as_of = t.shop_orders.agg(F.max("order_purchase_timestamp")).scalar()
    scored = WF.score_open_orders(production_bundle(spark, folder), FE.build_open_orders(t), as_of)
    return _written(spark, scored, "scored-open-orders").orderBy(F.desc(B.RISK), "order_id")


def promise_padding_by_route(spark: SparkSession, folder: str, on_time_target: float = 0.95, min_n: int = 100) -> DataFrame:
    return DE.promise_padding_by_route(_t(spark, folder, [*ORDER_TABLES, "order_items", "sellers"]), on_time_target, min_n)


def audit_raw_tables(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Count what fails each check of the raw tables and write the failing rows, by default to a fresh shared folder."""
    return AU.audit_raw_tables(load_tables(spark, folder), out_folder or new_run_dir(spark, "audit"))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return BU.cohort_retention(_t(spark, folder, ORDER_TABLES))


def late_rate_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return DE.late_rate_subtotals(exploration_dataset(spark, folder))


def seller_track_record(spark: SparkSession, folder: str) -> DataFrame:
    return DE.seller_track_record(_t(spark, folder, ["shop_orders", "order_items"]))


def late_delivery_causes(spark: SparkSession, folder: str) -> DataFrame:
    return DE.late_delivery_causes(_t(spark, folder, ["shop_orders", "order_items"]))


def uniform_city_names(spark: SparkSession, folder: str) -> DataFrame:
    return CI.uniform_city_names(_t(spark, folder, ["order_customers", "sellers", "geolocation"]))


def active_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Write one summary of buyers per day and count the different buyers of the last day, week, month and year from these."""
    return BU.active_buyers(materialize(BU.daily_buyers(_t(spark, folder, ORDER_TABLES)), "daily-buyers"))


def benchmark_calibration_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Reliability curve of each benchmark model's scores on the test orders."""
    return M.calibration_curve(_test_scores(spark, folder), group="model")


def describe_modelling_table(spark: SparkSession, folder: str) -> DataFrame:
    return P.describe_modelling_table(delivery_dataset(spark, folder), ("late", *NUMERIC_FEATURES))
