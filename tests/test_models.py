"""Preprocessing, training, calibration, persistence and scoring."""

import shutil
import time
from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import functions as F

from orderlens.models import bundle as B
from orderlens.models import learners as L
from orderlens.models import training as TR
from orderlens.models.preprocessing import fit_medians, fit_modes, fit_one_hot, fit_preprocessor, fit_standardizer
from orderlens.models.trees import BoostedTrees
from orderlens.plans import splits as SP
from orderlens.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from orderlens.session import new_run_dir

QUICK = TR.TrainingSettings(gbt=L.WEIGHTED_GBT.with_trees(5), folds=5)


def synthetic(spark, n=200, seed=0, late=None):
    """Modelling rows with normal numerics, states SP and RJ, alternating labels, hourly purchases."""
    rng = np.random.default_rng(seed)
    start = datetime(2018, 1, 1)
    rows = []
    for i in range(n):
        y = late[i] if late is not None else i % 2
        num = [float(v) for v in rng.normal(size=len(NUMERIC_FEATURES)) + y]
        rows.append((f"o{i:04d}", f"c{i}", f"u{i % 7}", start + timedelta(hours=i), int(y), *num,
                     "SP" if i % 3 else "RJ", "SP", "credit_card"))
    cols = (["order_id string", "customer_id string", "customer_unique_id string",
             "order_purchase_timestamp timestamp_ntz", "late int"]
            + [f"{c} double" for c in NUMERIC_FEATURES] + [f"{c} string" for c in CATEGORICAL_FEATURES])
    return spark.createDataFrame(rows, ", ".join(cols))


def test_median_mode_one_hot_and_scaling(spark):
    df = spark.createDataFrame(
        [(1.0, "a"), (2.0, "a"), (3.0, "b"), (10.0, "b"), (None, None)], "x double, s string")
    assert fit_medians(df, ["x"]).first()["median"] == 2.5
    assert fit_modes(df, ["s"]).first()["mode"] == "a"
    rows = [("p",)] * 20 + [("q",)] * 19
    vocab = {r["level"]: r["encoded_as"] for r in fit_one_hot(spark.createDataFrame(rows, "s string"), ["s"]).collect()}
    assert vocab == {"p": "p", "q": "infrequent"}
    sc = fit_standardizer(spark.createDataFrame([(1.0,), (3.0,), (5.0,)], "x double"), ["x"]).first()
    assert (sc["mean"], sc["scale"]) == (3.0, pytest.approx(np.std([1, 3, 5])))
    const = fit_standardizer(spark.createDataFrame([(2.0,), (2.0,)], "x double"), ["x"]).first()
    assert const["scale"] == 1.0


def test_unseen_level_encodes_as_zeros(spark):
    train = spark.createDataFrame([("p", 1.0)] * 20 + [("q", 2.0)] * 3, "s string, x double")
    prep = fit_preprocessor(train, ["x"], ["s"], min_frequency=20)
    assert prep.output_names == ["x", "s=p", "s=infrequent"]
    out = prep.transform(spark.createDataFrame([("new", None), ("q", 1.0)], "s string, x double")).collect()
    assert [list(r["features"]) for r in out] == [[1.0, 0.0, 0.0], [1.0, 0.0, 1.0]]


def test_fit_and_score_gives_finite_probabilities(spark):
    data = synthetic(spark, 80)
    member = TR.fit_member(data, QUICK, 1.0)
    p = np.array([r[0] for r in member.probability(data, "p").select("p").collect()])
    assert len(p) == 80 and np.isfinite(p).all() and ((p >= 0) & (p <= 1)).all()


def test_calibrated_training_and_roundtrip(spark):
    data = synthetic(spark, 200)
    bundle = TR.train_risk_model(data, QUICK)
    assert bundle.calibrated and bundle.model_name.endswith("isotonic") and len(bundle.members) == 5
    assert 0 <= bundle.threshold <= 1
    assert all(m.calibrator is not None for m in bundle.members)
    path = bundle.save(spark, new_run_dir(spark, "test-bundle") + "/nested/bundle")
    loaded = B.load_bundle(spark, path)
    before = bundle.score(data).select("order_id", F.col(B.RISK).alias("a"))
    after = loaded.score(data).select("order_id", F.col(B.RISK).alias("b"))
    diffs = before.join(after, "order_id").select(F.max(F.abs(F.col("a") - F.col("b")))).first()[0]
    assert diffs == 0.0 and (loaded.model_name, loaded.threshold) == (bundle.model_name, bundle.threshold)
    r = bundle.score(data).agg(F.min(B.RISK), F.max(B.RISK)).first()
    assert 0 <= r[0] <= r[1] <= 1


def test_single_class_holdout_falls_back_to_uncalibrated(spark):
    labels = [i % 2 for i in range(80)] + [1] * 20
    bundle = TR.train_risk_model(synthetic(spark, 100, late=labels), QUICK)
    assert not bundle.calibrated and bundle.model_name == "gbt_weighted" and bundle.threshold == 0.5
    assert bundle.info["n_fit"] == bundle.info["n_holdout"] == 100


def test_training_deals_the_folds_without_sorting_again(spark, monkeypatch):
    data = synthetic(spark, 100, late=[int(i % 7 in (0, 3)) for i in range(100)])
    train = SP.with_time_split(data, QUICK.holdout_frac).where("split = 'train'").drop("split")
    expected = {r["order_id"]: r["_fold"] for r in TR.stratified_folds(train, QUICK.folds).collect()}
    dealt = {}

    def fold(rows, k, settings, weight_1):
        dealt.setdefault("rows", rows)
        raise InterruptedError

    monkeypatch.setattr(TR, "_fit_fold", fold)
    monkeypatch.setattr(TR, "stratified_folds", None)
    with pytest.raises(InterruptedError):
        TR.train_risk_model(data, QUICK)
    assert {r["order_id"]: r["_fold"] for r in dealt["rows"].collect()} == expected


def test_trees_are_prepared_for_scoring_once(spark, monkeypatch):
    from orderlens.models import trees as T

    made, walk = [], T._Walk
    monkeypatch.setattr(T, "_Walk", lambda *a: made.append(a) or walk(*a))
    data = synthetic(spark, 60)
    member = TR.fit_member(data, QUICK, 1.0)
    first, again = (member.probability(data, "p").select("order_id", "p").collect() for _ in range(2))
    assert first == again and len(made) == 1


def test_wrong_kind_of_folder_is_rejected(spark, tmp_path):
    (tmp_path / "junk.txt").write_text("not a model")
    with pytest.raises(ValueError, match="not a model bundle"):
        B.load_bundle(spark, str(tmp_path))


def test_medians_are_exact_where_the_drawn_rows_miss_them(spark, monkeypatch):
    from orderlens.operators import quantiles as Q

    rng = np.random.default_rng(3)
    x, few = rng.normal(size=4001), rng.integers(0, 3, 4001)
    rows = [(float(a), float(b), None if i % 4 else float(a), None) for i, (a, b) in enumerate(zip(x, few))]
    df = spark.createDataFrame(rows, "x double, few double, gaps double, none double")
    expected = {"x": np.median(x), "few": np.median(few), "gaps": np.median(x[::4])}
    monkeypatch.setattr(Q, "DRAWN", 1000)
    # Brackets of five errors hold the median; those of none are too narrow, and the column is done in full.
    for errors in (5.0, 0.0):
        monkeypatch.setattr(Q, "ERRORS", errors)
        assert Q.exact_medians(df, df.columns) == pytest.approx(expected, abs=1e-15)


def test_preprocessing_takes_few_jobs_and_no_row_per_value(spark):
    data, tracker = synthetic(spark, 60), spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("preprocessing", "fit")
    prep = fit_preprocessor(data, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(tracker.getJobIdsForGroup("preprocessing")) <= 6
    assert prep.frequent["customer_state"] == ["RJ", "SP"] and prep.modes["customer_state"] == "SP"


class _DaysScorer:
    """Risk = estimated_delivery_days / 100, clipped to [0, 1]."""

    def probability(self, df, out):
        return df.withColumn(out, F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("estimated_delivery_days") / 100)))


def _ranking_rows(spark):
    rows = [("low", "u1", "c1", 10.0, 0), ("high", "u1", "c2", 80.0, 1), ("mid", "u1", "c3", 50.0, 0),
            ("other", "u2", "c4", 90.0, 1)]
    return spark.createDataFrame(rows, "order_id string, customer_unique_id string, customer_id string, "
                                       "estimated_delivery_days double, late int")


def test_chronological_split_from_shuffled_rows(spark):
    data = synthetic(spark, 100).orderBy(F.rand(5))
    split = SP.with_time_split(data, 0.2).toPandas()
    assert (split["split"] == "train").sum() == 80
    assert split[split.split == "train"].order_purchase_timestamp.max() <= split[split.split == "test"].order_purchase_timestamp.min()
    assert (SP.with_time_split(synthetic(spark, 90), 0.3).where("split = 'train'").count()) == 62
    for bad in (0.0, 1.0):
        with pytest.raises(ValueError):
            SP.with_time_split(data, bad)


def test_logistic_matches_newton_solution(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 2))
    y = (x[:, 0] + 0.5 * rng.normal(size=300) > 0).astype(float)
    w = np.where(y == 1, 300 / (2 * y.sum()), 300 / (2 * (300 - y.sum())))
    df = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, y)], "a double, b double, late int")
    prep = fit_preprocessor(df, ["a", "b"], [], scale_numeric=False)
    data = L.with_weights(prep.transform(df), float(w[y == 0][0]), float(w[y == 1][0]))
    model = L.logistic_classifier(float(w.sum())).fit(data)
    xb = np.hstack([x, np.ones((300, 1))])
    beta = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = xb.T @ (w * (p - y)) + np.r_[beta[:2], 0]
        hess = (xb * (w * p * (1 - p))[:, None]).T @ xb + np.diag([1, 1, 0])
        beta -= np.linalg.solve(hess, grad)
    assert np.allclose(list(model.coefficients) + [model.intercept], beta, atol=1e-4)


def test_load_or_train_rejects_a_foreign_folder_and_leaves_it(spark, sf001, tmp_path):
    from orderlens import jobs

    junk = tmp_path / "not-a-bundle"
    junk.mkdir()
    (junk / "notes.txt").write_text("kept")
    for retrain in (False, True):
        with pytest.raises(ValueError, match="not a model bundle"):
            jobs.load_or_train_bundle(spark, sf001, str(junk), retrain=retrain)
    assert (junk / "notes.txt").read_text() == "kept" and sorted(p.name for p in junk.iterdir()) == ["notes.txt"]


def test_saved_bundle_replaces_all_of_an_older_one(spark, tmp_path):
    data = synthetic(spark)
    calibrated = TR.train_risk_model(data, QUICK)
    assert any(m.calibrator is not None for m in calibrated.members)
    path = calibrated.save(spark, str(tmp_path / "bundle"))
    plain = replace(calibrated, calibrated=False, members=[replace(m, calibrator=None) for m in calibrated.members])
    plain.save(spark, path)
    loaded = B.load_bundle(spark, path)
    before, after = (sorted(r.risk for r in b.score(data, "risk", None).collect()) for b in (plain, loaded))
    assert all(m.calibrator is None for m in loaded.members) and before == after


def test_unfinished_save_is_trained_again(spark, sf001, tmp_path, monkeypatch):
    from orderlens import jobs

    path, write = str(tmp_path / "bundle"), B.write_text

    def stop_at_manifest(spark, name, text):
        if name.endswith("manifest.json"):
            raise RuntimeError("stopped")
        write(spark, name, text)

    spark.conf.set("spark.orderlens.gbt.trees", "2")
    try:
        with monkeypatch.context() as stopped:
            stopped.setattr(B, "write_text", stop_at_manifest)
            with pytest.raises(RuntimeError, match="stopped"):
                jobs.load_or_train_bundle(spark, sf001, path)
        assert [jobs.load_or_train_bundle(spark, sf001, path)[1] for _ in range(2)] == ["trained", "loaded"]
    finally:
        spark.conf.unset("spark.orderlens.gbt.trees")


def test_scores_do_not_depend_on_the_layout_of_rows(spark):
    data, seen = synthetic(spark, 200), []
    shuffles = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts, shuffle in ((2, "3"), (5, "8")):
            spark.conf.set("spark.sql.shuffle.partitions", shuffle)
            laid_out = data.orderBy(F.rand(parts)).repartition(parts)
            bundle = TR.train_risk_model(laid_out, QUICK)
            seen.append((bundle.threshold, sorted(map(tuple, bundle.score(data, "risk", None).select("order_id", "risk").collect()))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)
    assert seen[0] == seen[1]


def test_changed_files_give_new_tables_and_another_bundle(spark, sf001, tmp_path):
    from orderlens import jobs

    for name in jobs.MODEL_TABLES:
        shutil.copyfile(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    folder = str(tmp_path)
    bundle, rows = jobs.default_bundle_path(spark, folder), jobs.delivery_dataset(spark, folder).count()
    assert bundle == jobs.default_bundle_path(spark, folder)
    orders = pq.read_table(f"{sf001}/shop_orders.parquet")
    pq.write_table(orders.slice(0, orders.num_rows // 2), f"{folder}/shop_orders.parquet")
    assert jobs.default_bundle_path(spark, folder) != bundle
    assert 0 < jobs.delivery_dataset(spark, folder).count() < rows


def test_entry_points_fit_the_production_settings_unless_told_otherwise(spark):
    from orderlens import jobs

    assert jobs._settings(spark) == TR.TrainingSettings() and TR.TrainingSettings().gbt.trees == 500


def test_boosted_trees_take_no_jobs_per_tree_and_learn(spark):
    data, ids = synthetic(spark, 300), []
    tracker = spark.sparkContext.statusTracker()
    for trees in (2, 60):
        spark.sparkContext.setJobGroup(f"trees-{trees}", "fit")
        member = TR.fit_member(data, TR.TrainingSettings(gbt=L.WEIGHTED_GBT.with_trees(trees)), 1.0)
        ids.append(len(tracker.getJobIdsForGroup(f"trees-{trees}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert abs(ids[0] - ids[1]) <= 2 and member.model.getNumTrees == 60 and member.model.numFeatures == len(member.prep.output_names)
    scored = member.probability(data, "p").toPandas()
    assert scored[scored.late == 1].p.min() > scored[scored.late == 0].p.max()


def test_tasks_that_share_the_rows_fit_the_same_trees(spark, monkeypatch):
    from orderlens.models import boosting as BO

    data, seen = synthetic(spark, 300), []
    for rows_per_task in (1000, 100):
        monkeypatch.setattr(BO, "ROWS_PER_TASK", rows_per_task)
        seen.append(TR.fit_member(data, QUICK, 2.0).model.toDebugString.split("\n", 1)[1])
    assert seen[0] == seen[1]


def test_tasks_that_share_the_rows_do_not_wait_for_each_other(spark, monkeypatch):
    from orderlens.models import boosting as BO

    data = synthetic(spark, 300)
    monkeypatch.setattr(BO, "ROWS_PER_TASK", 150)
    began = time.monotonic()
    member = TR.fit_member(data, TR.TrainingSettings(gbt=L.WEIGHTED_GBT.with_trees(100)), 2.0)
    # Some hundred exchanges; a barrier's own would take a second each.
    assert member.model.getNumTrees == 100 and time.monotonic() - began < 60


def test_tasks_share_rows_where_only_spark_opens_the_shared_folder(spark, monkeypatch):
    from orderlens.models import boosting as BO

    monkeypatch.setattr(BO, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(BO, "new_run_dir", lambda *_: "viewfs://store/sums")
    two = TR.TrainingSettings(gbt=L.WEIGHTED_GBT.with_trees(2))
    assert TR.fit_member(synthetic(spark, 100), two, 2.0).model.getNumTrees == 2


def test_trees_score_like_the_mllib_model_of_their_folder(spark, tmp_path):
    data = synthetic(spark, 120, late=[int(i % 5 in (0, 2)) for i in range(120)])
    some = F.col("order_id") < "o0100"
    member = TR.fit_member(data.where(some), QUICK, 2.0)
    state = F.when(F.col("order_id") < "o0110", F.col("customer_state")).otherwise("new")
    rows = data.withColumn("customer_state", state).withColumn("price_total", F.when(some, F.col("price_total")))
    scored = member.raw_probability(rows, "p")
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert "ArrowEvalPython" in plan and "GBTClassification" not in plan
    member.model.save(str(tmp_path / "trees"))
    mllib = GBTClassificationModel.load(str(tmp_path / "trees"))
    expected = {r.order_id: r.probability[1] for r in mllib.transform(member.prep.transform(rows)).collect()}
    assert {r.order_id: r.p for r in scored.collect()} == pytest.approx(expected, abs=1e-12)
    # Folders that MLlib wrote itself can be read as well.
    mllib.save(str(tmp_path / "again"))
    again = B.Member(member.prep, BoostedTrees.load(str(tmp_path / "again")))
    assert {r.order_id: r.p for r in again.raw_probability(rows, "p").collect()} == pytest.approx(expected, abs=1e-12)
