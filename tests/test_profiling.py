"""Profiling edge cases: constant and binary columns, empty months, lift support, selection."""

from datetime import datetime as dt

import numpy as np
import pytest

from orderlens.plans import profiling as P


def test_binary_feature_collapses_to_one_decile_and_constant_has_none(spark):
    rows = [(0.0 if i < 64 else 1.0, 5.0, i % 2) for i in range(100)]
    df = spark.createDataFrame(rows, "b double, c double, late int")
    bins = P.decile_target_rate(df, ["b", "c"]).collect()
    assert [(r["feature"], r["bin"]) for r in bins] == [("b", 1)]
    corr = {r["feature"]: r["corr_with_late"] for r in P.target_correlation(df, ["b", "c"]).collect()}
    assert corr["c"] is None and -1 <= corr["b"] <= 1


def test_correlation_matrix_pairwise_complete(spark):
    rng = np.random.default_rng(0)
    a = rng.normal(size=200)
    b = a * 2 + rng.normal(size=200)
    rows = [(float(x), None if i % 3 == 0 else float(y), 1.0) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double, k double")
    got = {(r["feature_a"], r["feature_b"]): r["r"] for r in P.correlation_matrix(df, ["a", "b", "k"]).collect()}
    keep = np.array([i % 3 != 0 for i in range(200)])
    assert got[("a", "b")] == pytest.approx(np.corrcoef(a[keep], b[keep])[0, 1])
    assert got[("a", "b")] == got[("b", "a")] and got[("a", "a")] == 1.0
    assert got[("k", "a")] is None and got[("k", "k")] is None


def test_month_spine_keeps_empty_months(spark):
    df = spark.createDataFrame([(dt(2020, 10, 3), 1), (dt(2020, 12, 9), 0)],
                               "order_purchase_timestamp timestamp_ntz, late int")
    rows = {str(r["month"]): (r["orders"], r["late_rate"]) for r in P.monthly_late_rate(df).collect()}
    assert rows == {"2020-10-01": (1, 1.0), "2020-11-01": (0, None), "2020-12-01": (1, 0.0)}


def test_lift_uses_base_rate_before_support_filter(spark):
    rows = [("A", 1)] * 3 + [("A", 0)] + [(None, 0)] * 4 + [("B", 1)]
    df = spark.createDataFrame(rows, "s string, late int")
    got = {r["category"]: r for r in P.categorical_lift(df, ["s"], min_n=2).collect()}
    assert set(got) == {"A", "missing"}
    assert got["A"]["lift_vs_base"] == pytest.approx(0.75 / (4 / 9))


def test_cramers_v_and_width(spark):
    rows = [("x", 1)] * 20 + [("y", 0)] * 20 + [("z", 0)] * 19
    df = spark.createDataFrame(rows, "f string, late int")
    assert P.cramers_v(df, ["f"]).first()["cramers_v"] == pytest.approx(1.0)
    assert P.encoded_width(df, ["f"]).first()["encoded_width"] == 3
    one = spark.createDataFrame([("x", 1)] * 5, "f string, late int")
    assert P.cramers_v(one, ["f"]).first()["cramers_v"] == 0.0


def test_selection_keeps_first_feature_even_over_budget(spark):
    rows = [(f"a{i % 30}", f"b{i % 3}", i % 2) for i in range(900)]
    df = spark.createDataFrame(rows, "wide string, narrow string, late int")
    got = {r["feature"]: r for r in P.categorical_selection(df, ["wide", "narrow"], max_width=10, min_v=0.0).collect()}
    assert got["wide"]["encoded_width_train"] == 30
    assert sum(r["selected"] for r in got.values()) >= 1
    assert all(r["reason"] != "within one-hot budget" for r in got.values())
