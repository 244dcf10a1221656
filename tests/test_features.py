"""Feature tables on hand-built orders, including a three-order example with worked values."""

from datetime import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.plans import features as FE
from orderlens.schemas import NUMERIC_FEATURES, POST_PURCHASE_COLUMNS
from tests import toy


def test_three_orders_shape_label_and_values(spark):
    t = toy.three_orders(spark)
    rows = {r["order_id"]: r for r in FE.build_delivery_dataset(t).collect()}
    assert set(rows) == {"o1", "o2"}
    o1, o2 = rows["o1"], rows["o2"]
    assert (o1["late"], o2["late"]) == (0, 1)
    assert (o1["same_state"], o2["same_state"]) == (1.0, 0.0)
    assert o1["estimated_delivery_days"] == 9 and o1["shipping_limit_days"] == 4
    assert (o1["purchase_month"], o1["purchase_dayofweek"], o2["purchase_dayofweek"]) == (1, 0, 3)
    assert o1["freight_ratio"] == pytest.approx(10 / 101)
    assert o2["freight_ratio"] == pytest.approx(25 / 51)
    assert (o1["product_volume_cm3_total"], o2["product_weight_g_total"]) == (3000, 1500)
    assert (o1["payment_installments_max"], o1["payment_value_total"], o2["payment_type"]) == (3, 110, "boleto")
    assert o1["geo_distance_km"] == pytest.approx(0.0)
    assert o2["geo_distance_km"] == pytest.approx(1217.751, abs=1e-3)
    assert (o2["customer_state"], o2["seller_state"]) == ("RJ", "BA")


def test_no_post_purchase_column_and_positive_promise(spark):
    df = FE.build_delivery_dataset(toy.three_orders(spark))
    assert not set(POST_PURCHASE_COLUMNS) & set(df.columns)
    assert all(dict(df.dtypes)[c] == "double" for c in NUMERIC_FEATURES)
    assert df.where(F.col("estimated_delivery_days") <= 0).count() == 0


def test_late_is_strictly_after_the_promised_instant(spark):
    promise = dt(2020, 5, 10)
    t = toy.bundle(spark, shop_orders=[
        ("a", "c", "delivered", dt(2020, 5, 1), None, None, promise, promise),
        ("b", "c", "delivered", dt(2020, 5, 1), None, None, dt(2020, 5, 10, 0, 0, 1), promise),
        ("c", "c", "delivered", dt(2020, 5, 1), None, None, None, promise),
        ("d", "c", "shipped", dt(2020, 5, 1), None, None, dt(2020, 5, 11), promise),
    ])
    got = {r["order_id"]: r["late"] for r in FE.late_label(t.shop_orders).collect()}
    assert got == {"a": 0, "b": 1}


def test_orders_without_lines_keep_null_line_features(spark):
    t = toy.three_orders(spark)
    t = toy.bundle(spark, shop_orders=[tuple(r) for r in t.shop_orders.collect()],
                   order_items=[("o2", 1, "p2", "s2", dt(2018, 2, 5), None, 25.0)],
                   products=[("p2", "x", 1, 1, 1, None, None, 1, 1)])
    rows = {r["order_id"]: r for r in FE.build_delivery_dataset(t).collect()}
    assert rows["o1"]["n_items"] is None and rows["o1"]["price_total"] is None
    assert rows["o2"]["price_total"] == 0.0 and rows["o2"]["product_weight_g_total"] is None


def test_primary_seller_skips_lines_without_a_seller(spark):
    ts = dt(2020, 1, 1)
    items = toy.bundle(spark, order_items=[
        ("o", 1, "p", None, ts, 1.0, 1.0), ("o", 2, "p", "b", ts, 1.0, 1.0), ("o", 3, "p", "a", ts, 1.0, 1.0),
        ("q", None, "p", "z", ts, 1.0, 1.0), ("q", 4, "p", "y", ts, 1.0, 1.0),
    ]).order_items
    got = {r["order_id"]: r["primary_seller_id"] for r in FE.primary_seller(items).collect()}
    assert got == {"o": "b", "q": "y"}


def test_dominant_payment_is_the_largest_single_payment(spark):
    pays = toy.bundle(spark, order_payments=[
        ("o", 1, "voucher", 1, 30.0), ("o", 2, "voucher", 1, 30.0), ("o", 3, "credit_card", 1, 40.0),
        ("n", 1, "boleto", 1, None), ("n", 2, "debit_card", 1, 5.0),
    ]).order_payments
    got = {r["order_id"]: r["payment_type"] for r in FE.dominant_payment_type(pays).collect()}
    assert got == {"o": "credit_card", "n": "debit_card"}


def test_out_of_box_points_and_unknown_seller_give_null_distance(spark):
    ts = dt(2020, 1, 1)
    t = toy.bundle(
        spark,
        shop_orders=[("o", "c", "delivered", ts, None, None, ts, ts)],
        order_customers=[("c", "u", 7000, "x", "SP")],
        order_items=[("o", 1, "p", "ghost", ts, 1.0, 1.0)],
        geolocation=[(7000, 40.0, -46.0, "x", "SP"), (7000, -23.0, 10.0, "x", "SP")],
    )
    row = FE.geo_distance(t).first()
    assert row["geo_distance_km"] is None and row["same_state"] is None
    assert FE.zip_centroids(t.geolocation).count() == 0


def test_exploration_table_categories_and_ship_by_spread(spark):
    ts = dt(2020, 1, 1)
    t = toy.bundle(
        spark,
        shop_orders=[("o", "c", "delivered", ts, None, None, dt(2020, 1, 5), dt(2020, 1, 9))],
        order_items=[("o", 2, "p1", "s", dt(2020, 1, 3), 1.0, 1.0), ("o", 1, "p2", "s", dt(2020, 1, 4), 1.0, 1.0)],
        products=[("p1", "brinquedos", 1, 1, 1, 1, 1, 1, 1), ("p2", None, 1, 1, 1, 1, 1, 1, 1)],
        category_translation=[("brinquedos", "toys")],
    )
    row = FE.build_exploration_dataset(t).first()
    assert row["shipping_limit_days_min"] == 2 and row["shipping_limit_days_range"] == 1
    assert row["n_unique_shipping_limits"] == 2 and row["n_product_categories"] == 1
    assert row["primary_product_category"] == "toys"
    assert "order_id" not in FE.build_exploration_dataset(t).columns


def test_restricting_to_one_person_keeps_that_persons_rows(spark, sf001):
    from orderlens.sources.tables import load_tables

    t = load_tables(spark, sf001)
    full = FE.build_delivery_dataset(t)
    person = full.groupBy("customer_unique_id").count().orderBy(F.desc("count"), "customer_unique_id").first()[0]
    expected = sorted(map(tuple, full.where(F.col("customer_unique_id") == person).collect()))
    got = sorted(map(tuple, FE.build_delivery_dataset(FE.restrict_to_person(t, person)).collect()))
    assert got == expected and len(got) >= 1
