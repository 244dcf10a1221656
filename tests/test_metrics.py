"""Classifier metrics: worked examples and brute force on random scores with ties."""

import numpy as np
import pytest

from orderlens.plans import metrics as M


def _df(spark, labels, scores):
    return spark.createDataFrame([(int(a), float(b)) for a, b in zip(labels, scores)], "late int, score double")


def test_worked_example_six_rows(spark):
    df = _df(spark, [0, 1, 0, 1, 1, 0], [0.1, 0.9, 0.2, 0.8, 0.6, 0.3])
    row = M.classifier_metrics(df).first().asDict()
    assert set(row) == {"pr_auc", "roc_auc", "brier", "f1", "threshold", "accuracy"}
    assert row["threshold"] == 0.6 and row["brier"] == pytest.approx(0.058333, abs=1e-6)
    assert row["pr_auc"] == row["roc_auc"] == row["f1"] == row["accuracy"] == 1.0


def test_step_average_precision_and_auc(spark):
    df = _df(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    assert M.average_precision(df).first()[0] == pytest.approx(0.833333, abs=1e-6)
    assert M.roc_auc(df).first()[0] == pytest.approx(0.75)


def test_best_f1_ties_go_to_the_lowest_threshold(spark):
    df = _df(spark, [1, 0, 0, 1], [0.9, 0.8, 0.7, 0.6])
    assert M.best_f1_threshold(df).first()["threshold"] == 0.6


def test_threshold_from_ten_day_steps(spark):
    # Risk = days / 100 for days 10, 20, 30, 40 with labels 0, 0, 1, 1.
    df = _df(spark, [0, 0, 1, 1], [0.1, 0.2, 0.3, 0.4])
    assert M.operating_threshold_value(df) == (0.3, False)
    assert M.operating_threshold_value(_df(spark, [1, 1], [0.2, 0.4])) == (0.5, True)


def _brute(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    P, N = labels.sum(), (1 - labels).sum()
    ts = np.unique(scores)[::-1]
    ap, prev_r, curve = 0.0, 0.0, []
    for t in ts:
        tp = ((scores >= t) & (labels == 1)).sum()
        fp = ((scores >= t) & (labels == 0)).sum()
        r = tp / P
        ap += (r - prev_r) * tp / (tp + fp)
        prev_r = r
        curve.append((t, tp, fp))
    pos, neg = scores[labels == 1], scores[labels == 0]
    auc = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (P * N)
    f1 = [(0.0 if tp == 0 else 2 * tp / (tp + fp + P), t) for t, tp, fp in curve]
    best = max(f1, key=lambda x: (x[0], -x[1]))
    return ap, auc, best, curve


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_curve_metrics_match_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    labels = rng.integers(0, 2, size=300)
    scores = np.round(rng.random(300) * 0.6 + labels * 0.3, 2)  # rounding makes ties
    ap, auc, best, curve = _brute(labels, scores)
    df = _df(spark, labels, scores)
    assert M.average_precision(df).first()[0] == pytest.approx(ap)
    assert M.roc_auc(df).first()[0] == pytest.approx(auc)
    b = M.best_f1_threshold(df).first()
    assert (b["f1"], b["threshold"]) == pytest.approx(best)
    got = sorted((r["threshold"], r["tp"], r["fp"]) for r in M.precision_recall_curve(df).collect())
    assert got == sorted((float(t), int(tp), int(fp)) for t, tp, fp in curve)


def test_no_positive_gives_null_metrics(spark):
    df = _df(spark, [0, 0], [0.2, 0.4])
    assert M.average_precision(df).first()[0] is None
    assert M.roc_auc(df).first()[0] is None


def test_calibration_bins_are_quantile_based(spark):
    df = _df(spark, [0, 1, 0, 1, 1, 0], [0.1, 0.9, 0.2, 0.8, 0.6, 0.3])
    rows = M.calibration_curve(df).collect()
    assert sum(r["n"] for r in rows) == 6
    assert M.calibration_curve(_df(spark, [0, 1], [0.5, 0.5])).count() == 0


def test_rows_without_a_late_one(spark):
    row = M.classifier_metrics(_df(spark, [0, 0, 0], [0.1, 0.4, 0.9]), 0.5).first()
    assert row.pr_auc is None and row.roc_auc is None and row.f1 == 0 and row.accuracy == pytest.approx(2 / 3)
