"""Analytics edge cases on hand-built rows."""

from datetime import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.functions.expressions import bias_corrected_skew, whole_days
from orderlens.plans import analytics as A
from tests import toy


def test_gap_under_a_day_across_midnight_is_zero(spark):
    t = toy.bundle(
        spark,
        shop_orders=[
            ("a", "c1", "delivered", dt(2020, 1, 1, 23, 30), None, None, None, dt(2020, 2, 1)),
            ("b", "c2", "delivered", dt(2020, 1, 2, 0, 30), None, None, None, dt(2020, 2, 1)),
            ("c", "c3", "delivered", dt(2020, 1, 5, 0, 30), None, None, None, dt(2020, 2, 1)),
            ("d", "c4", "delivered", dt(2020, 1, 5, 0, 30), None, None, None, dt(2020, 2, 1)),
        ],
        order_customers=[("c1", "u", 1, "x", "SP"), ("c2", "u", 1, "x", "SP"), ("c3", "u", 1, "x", "SP"),
                         ("c4", "v", 1, "x", "SP")],
    )
    got = {r["order_id"]: r["gap_days"] for r in A.purchase_gaps(t).collect()}
    assert got == {"b": 0, "c": 3}


def test_whole_days_floor_negative_durations(spark):
    row = spark.range(1).select(
        whole_days(F.lit(dt(2020, 1, 1, 1)).cast("timestamp_ntz"), F.lit(dt(2020, 1, 1)).cast("timestamp_ntz")).alias("a"),
        whole_days(F.lit(dt(2020, 1, 1)).cast("timestamp_ntz"), F.lit(dt(2020, 1, 1, 23)).cast("timestamp_ntz")).alias("b"),
    ).first()
    assert (row["a"], row["b"]) == (-1, 0)


def test_bias_corrected_skew_and_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "gap_days bigint")
    row = A._gap_stats(df).first()
    assert row["median"] == 2.5 and row["q1"] == 1.75
    assert row["skew"] == pytest.approx(1.763633, abs=1e-6)
    assert spark.createDataFrame([(1.0,), (2.0,)], "x double").agg(bias_corrected_skew("x")).first()[0] is None


def test_average_rank_truncates_ties(spark):
    df = spark.createDataFrame([(f"c{i}", v) for i, v in enumerate([5, 5, 5, 3, 3, 1])], "category string, orders bigint")
    got = [r[0] for r in df.select(A._average_rank("orders")).orderBy(F.desc("orders")).collect()]
    assert sorted(got) == [2, 2, 2, 4, 4, 6]


def test_eta_buckets_are_right_closed_and_all_kept(spark):
    ts = dt(2020, 1, 1)
    t = toy.bundle(
        spark,
        shop_orders=[
            ("a", "c", "delivered", ts, None, None, dt(2020, 1, 11), dt(2020, 1, 11)),
            ("b", "c", "delivered", ts, None, None, dt(2020, 1, 16), dt(2020, 1, 11)),
        ],
        order_reviews=[("r1", "a", 4, None, None, ts, ts), ("r2", "b", 2, None, None, ts, ts)],
    )
    rows = {r["bucket"]: (r["mean_score"], r["reviews"]) for r in A.review_by_eta_bucket(t).collect()}
    assert len(rows) == 8
    assert rows["-5..0"] == (4.0, 1) and rows["0..5"] == (2.0, 1) and rows[">20"] == (None, 0)


def test_late_review_impact_counts_missing_delivery_as_on_time(spark):
    ts = dt(2020, 1, 1)
    t = toy.bundle(
        spark,
        shop_orders=[
            ("a", "c", "delivered", ts, None, None, None, dt(2020, 1, 5)),
            ("b", "c", "delivered", ts, None, None, dt(2020, 1, 9), dt(2020, 1, 5)),
            ("x", "c", "canceled", ts, None, None, None, dt(2020, 1, 5)),
        ],
        order_reviews=[("r1", "a", 5, None, None, ts, ts), ("r2", "b", 1, None, None, ts, ts),
                       ("r3", "b", 3, None, None, ts, ts), ("r4", "x", 1, None, None, ts, ts)],
    )
    rows = {r["group"]: r for r in A.late_review_impact(t).collect()}
    assert rows["on-time"]["orders"] == 1 and rows["late"]["orders"] == 2
    assert rows["late"]["pct_1_star"] == 0.5 and rows["late"]["late_share"] == 0.5


def test_two_reviews_of_one_order_count_once_per_category(spark):
    ts = dt(2020, 1, 1)
    t = toy.bundle(
        spark,
        order_items=[("o", 1, "p", "s", ts, 10.0, 1.0), ("o", 2, "p", "s", ts, 10.0, 1.0)],
        products=[("p", "brinquedos", 1, 1, 1, 1, 1, 1, 1)],
        category_translation=[("brinquedos", "toys")],
        order_reviews=[("r1", "o", 5, None, None, ts, ts), ("r2", "o", 1, None, None, ts, ts)],
    )
    row = A.category_stats(t).first()
    assert (row["category"], row["gmv"], row["orders"], row["items"], row["avg_rating"]) == ("toys", 20.0, 1, 2, 3.0)
    assert row["gmv_share_pct"] == 100.0


def test_t_distribution_p_values():
    assert A._student_t_two_sided(2.0, 10) == pytest.approx(0.073388, abs=1e-6)
    assert A._student_t_two_sided(2.5, 3) == pytest.approx(0.087707, abs=1e-6)
    assert A._student_t_two_sided(0.0, 5) == pytest.approx(1.0)
