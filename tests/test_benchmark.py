"""The benchmark's tables against direct computation from the candidates' scores."""

import threading
from datetime import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from orderlens.models import learners as L
from orderlens.plans import features as FE
from tests import toy


def test_class_weights(spark):
    rows = spark.createDataFrame([(0,)] * 6 + [(1,)] * 2, "late int")
    assert tuple(L.class_weights(rows).first()) == (6, 2, 3.0, 8 / 12, 8 / 4)
    assert tuple(L.class_weights(rows.where("late = 0")).first()) == (6, 0, 1.0, 0.5, None)


def test_open_orders_have_the_features_they_would_have_had_delivered(spark):
    base = toy.three_orders(spark)
    tables = {n: [tuple(r) for r in base.table(n).collect()] for n in
              ("order_items", "products", "order_customers", "sellers", "order_payments", "geolocation")}
    delivered = [tuple(r) for r in base.shop_orders.collect()][:2]
    under_way = [(*r[:2], "shipped", r[3], None, None, None, r[7]) for r in delivered]
    bare = ("o9", "nobody", "created", dt(2018, 1, 1), None, None, None, dt(2018, 1, 10))
    closed = ("o8", "c1", "unavailable", dt(2018, 1, 1), None, None, None, dt(2018, 1, 10))
    features = ["order_id", "geo_distance_km", "price_total", "payment_type", "estimated_delivery_days", "shipping_limit_days", "customer_state"]
    known = FE.build_delivery_dataset(toy.bundle(spark, shop_orders=delivered, **tables)).select(features).collect()
    found = FE.build_open_orders(toy.bundle(spark, shop_orders=[*under_way, bare, closed], **tables))
    assert sorted(map(tuple, found.where(F.col("order_id") != "o9").select(features).collect())) == sorted(map(tuple, known))
    assert found.count() == 3 and found.where("order_id = 'o9'").first()["price_total"] is None
