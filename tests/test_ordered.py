"""Global positions, running sums and lags without a single-task window, against pandas."""

import random

import numpy as np
import pandas as pd
import pytest

from orderlens.operators.ordered import with_previous, with_running_totals
from orderlens.operators.quantiles import approx_quantiles, exact_quantiles, long_values


def _rows(n=2000, seed=3):
    rng = random.Random(seed)
    # One group holds about a third of the rows, as a hot key would.
    return [("hot" if rng.random() < 0.34 else rng.choice("abcdefgh"), i, rng.random(), rng.randint(0, 1))
            for i in range(n)]


def test_positions_and_running_sums_match_a_sort(spark):
    df = spark.createDataFrame(_rows(), "g string, i long, v double, y int").repartition(5)
    out = with_running_totals(df, ["g", ("i", "desc")], {"cv": df.v, "cy": df.y}, total="n", n_buckets=4).toPandas()
    out = out.sort_values(["g", "i"], ascending=[True, False]).reset_index(drop=True)
    assert (out["_pos"].to_numpy() == np.arange(len(out))).all()
    assert np.allclose(out["cv"], np.cumsum(out["v"])) and (out["cy"] == np.cumsum(out["y"])).all()
    assert (out["n"] == len(out)).all()


def test_positions_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(_rows(500), "g string, i long, v double, y int")
    a = {r["i"]: r["_pos"] for r in with_running_totals(df.repartition(7), ["g", "i"], n_buckets=3).collect()}
    b = {r["i"]: r["_pos"] for r in with_running_totals(df.coalesce(1), ["g", "i"], n_buckets=11).collect()}
    assert a == b


def test_previous_value_within_group(spark):
    df = spark.createDataFrame(_rows(), "g string, i long, v double, y int").repartition(4)
    got = with_previous(df, "g", ["i"], "v", "prev", n_buckets=6).toPandas().sort_values(["g", "i"])
    expected = got.groupby("g")["v"].shift(1)
    assert ((got["prev"].isna() & expected.isna()) | (got["prev"] == expected)).all()


@pytest.mark.parametrize("max_buffer", [0, 10**6])
def test_exact_quantiles_match_numpy_linear(spark, max_buffer):
    rng = np.random.default_rng(0)
    vals = {"a": rng.normal(size=301), "b": rng.integers(0, 5, size=57).astype(float), "c": np.array([7.0])}
    rows = [(k, float(x)) for k, v in vals.items() for x in v]
    df = spark.createDataFrame(rows, "feature string, value double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r["feature"], r["p"]): r["q"] for r in exact_quantiles(df, probs, max_buffer=max_buffer).collect()}
    for k, v in vals.items():
        for p in probs:
            assert np.isclose(got[(k, p)], np.quantile(v, p)), (k, p)


def test_approx_quantiles_stay_within_rank_error(spark):
    rng = np.random.default_rng(1)
    x = rng.exponential(size=5000)
    df = spark.createDataFrame([(float(v),) for v in x], "x double")
    long = long_values(df, ["x"])
    srt = np.sort(x)
    for r in approx_quantiles(long, [0.25, 0.5, 0.75], accuracy=1000).collect():
        rank = np.searchsorted(srt, r["q"])
        assert abs(rank - r["p"] * len(x)) <= 0.01 * len(x)


def test_exact_quantiles_shuffle_few_values_of_a_large_group(spark):
    from orderlens.operators.quantiles import _bracketed

    x = np.random.default_rng(3).permutation(np.concatenate([np.random.default_rng(4).normal(size=30_000), np.zeros(5_000)]))
    rows = spark.createDataFrame(pd.DataFrame({"feature": "a", "value": x})).unionByName(
        spark.createDataFrame([(None, float(i)) for i in range(6)], "feature string, value double"))
    probs = [0.0, 0.25, 0.5, 0.99, 1.0]
    got = {(r["feature"], r["p"]): r["q"] for r in exact_quantiles(rows, probs).collect()}
    assert [got["a", p] for p in probs] == pytest.approx(list(np.quantile(x, probs)), rel=1e-12)
    assert [got[None, p] for p in probs] == pytest.approx(list(np.quantile(range(6), probs)), rel=1e-12)
    assert _bracketed(rows, probs, "feature", "value").distinct().count() < 1_500
