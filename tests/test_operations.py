"""Jobs that run the marketplace, on small tables with worked answers. All rows are made up for the tests."""

import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime as dt, timedelta

import pytest

from orderlens import jobs
from orderlens.operators.components import connected_groups
from orderlens.plans import audit, buyers, cities, deliveries, drift
from orderlens.session import new_run_dir
from tests.conftest import duck
from tests.toy import bundle

D = timedelta(days=1)
T0 = dt(2021, 1, 1)


def order(i, bought, promised=None, arrived=None, status="delivered", carrier=None, customer="c1"):
    return (f"o{i}", customer, status, bought, bought, carrier, arrived, promised or bought + 10 * D)


def line(i, seller, n=1, ship_by=None):
    return (f"o{i}", n, "p1", seller, ship_by or T0, 1.0, 1.0)


def test_drift_of_shifted_equal_and_missing_columns(spark):
    rows = [("train", 1, float(i), 5.0, None, "a" if i < 3 else "b", None) for i in range(4)]
    rows += [("test", 0, float(i + 2), 5.0, None, "a" if i < 1 else "c", "x") for i in range(4)]
    df = spark.createDataFrame(rows, "split string, late int, moved double, same double, none double, level string, new string")
    got = [tuple(r) for r in drift.feature_drift(df, ["late", "moved", "same", "none"], ["level", "new"]).collect()]
    assert got == [("late", 0.0, 0.0, 1.0), ("level", 0.0, 0.0, 0.75), ("moved", 0.0, 0.0, 0.5), ("same", 0.0, 0.0, 0.0),
                   ("new", 1.0, 0.0, None), ("none", 1.0, 1.0, None)]


def test_padding_is_an_observed_delay_that_enough_orders_keep(spark):
    delays = [-3, -2, -1, 0, 1, 2, 5, 8, 9, 30]
    orders = [order(i, T0, T0 + 10 * D, T0 + (10 + d) * D) for i, d in enumerate(delays)]
    t = bundle(spark, shop_orders=orders, order_items=[line(i, "s1") for i in range(9)], sellers=[("s1", 1, "x", "AA")],
               order_customers=[("c1", "u1", 1, "y", "BB")])
    r = {x.seller_state: x for x in deliveries.promise_padding_by_route(t, on_time_target=0.8, min_n=1).collect()}
    assert r["AA"].customer_state == "BB" and r["AA"].orders == 9 and r["AA"].late_rate == 5 / 9
    assert r["AA"].promised_days == 10.0 and r["AA"].actual_days == 11.0 and r["AA"].padding_days == 8.0
    assert (r["missing"].orders, r["missing"].padding_days) == (1, 30.0)
    assert [x.orders for x in deliveries.promise_padding_by_route(t, min_n=2).collect()] == [9]


def test_late_orders_are_traced_to_seller_or_carrier(spark):
    late, fine = T0 + 12 * D, T0 + 5 * D
    orders = [order(1, T0, None, late, carrier=T0 + 4 * D), order(2, T0, None, late, carrier=T0 + 1 * D), order(3, T0, None, late),
              order(4, T0, None, fine, carrier=T0 + 4 * D), order(5, T0, None, fine, carrier=T0 + D)]
    lines = [line(i, "s1", ship_by=T0 + D) for i in (1, 2, 3, 4)] + [line(1, "s2", 2, T0 + 2 * D)]
    got = {r[0]: tuple(r)[1:] for r in deliveries.late_delivery_causes(bundle(spark, shop_orders=orders, order_items=lines)).collect()}
    assert got == {"s1": (4, 3, 1, 1, 1, 2 / 3, 8.0), None: (1, 0, 0, 0, 0, None, 4.0)}


def test_track_record_knows_only_what_came_before(spark):
    orders = [order(1, T0, None, T0 + 11 * D), order(2, T0 + 5 * D, None, T0 + 6 * D), order(3, T0 + 11 * D, status="shipped"),
              order(4, T0 + 30 * D, None, T0 + 31 * D), order(5, T0 + 31 * D, status="created"), order(6, T0, status="created")]
    lines = [line(i, "s1") for i in (1, 2, 3, 4, 5)] + [line(7, "s0")]
    got = {r.order_id: tuple(r)[1:] for r in deliveries.seller_track_record(bundle(spark, shop_orders=orders, order_items=lines)).collect()}
    assert got == {
        "o1": ("s1", 0, 0, None, None), "o2": ("s1", 1, 0, None, None),
        # The first order arrives at the very moment of the third and does not count yet.
        "o3": ("s1", 2, 1, 0.0, 0), "o4": ("s1", 3, 2, 0.5, 1), "o5": ("s1", 3, 2, 0.5, 1), "o6": (None, None, None, None, None),
    }


def test_audit_counts_and_writes_failing_rows(spark):
    t = bundle(
        spark, shop_orders=[order(1, T0, None, T0), order(2, T0, carrier=T0 - D, customer="gone"), order(2, T0, customer="gone")],
        order_items=[line(1, "s1"), line(9, None)], order_payments=[("o1", 1, "boleto", 1, 1.0)], order_customers=[("c1", "u1", 1, "y", "BB")],
        products=[("p1", "toys", 1, 1, 1, 1, 1, 1, 1), ("p2", None, 1, 1, 1, 1, 1, 1, 1)], sellers=[("s1", 1, "x", "AA")],
        geolocation=[(1, -20.0, -40.0, "x", "AA"), (1, 50.0, -40.0, "x", "AA"), (1, None, -40.0, "x", "AA")],
    )
    out = new_run_dir(spark, "test-audit")
    got = {r.check: (r.rows, r.failed) for r in audit.audit_raw_tables(t, out).collect()}
    assert got == {
        "order_without_customer": (3, 2), "order_without_lines": (3, 2), "order_without_payment": (3, 2), "line_without_order": (2, 1),
        "payment_without_order": (1, 0), "review_without_order": (0, 0), "line_without_product": (2, 0), "line_without_seller": (2, 1),
        "delivered_without_date": (3, 2), "carrier_before_approval": (3, 1), "point_outside_box": (3, 2), "category_without_translation": (2, 1),
    }
    lines = audit.read_failing_rows(spark, out, "order_items").select("check", "order_id").collect()
    assert sorted(map(tuple, lines)) == [("line_without_order", "o9"), ("line_without_seller", "o9")]
    assert audit.read_failing_rows(spark, out, "order_reviews").count() == 0


def test_cohorts_return_in_later_months_only(spark):
    months = {"u1": [1, 1, 3], "u2": [1], "u3": [2, 4, 4]}
    people = [(f"c{u}{k}", u, 1, "x", "AA") for u, ms in months.items() for k in range(len(ms))]
    orders = [order(f"{u}{k}", dt(2021, m, 5), customer=f"c{u}{k}") for u, ms in months.items() for k, m in enumerate(ms)]
    t = bundle(spark, shop_orders=[*orders, order("lost", dt(2022, 1, 1), customer="nobody")], order_customers=people)
    got = sorted((r.cohort_month.month, r.months_since, r.persons, r.buyers, r.returned_share) for r in buyers.cohort_retention(t).collect())
    assert got == [(1, 0, 2, 2, 0.0), (1, 1, 2, 0, 0.0), (1, 2, 2, 1, 0.5), (1, 3, 2, 0, 0.5), (2, 0, 1, 1, 0.0), (2, 1, 1, 0, 0.0), (2, 2, 1, 1, 1.0)]


def test_buyer_ranges_come_from_daily_summaries(spark, sf001):
    exact = duck(sf001).execute("""
        WITH b AS (SELECT DISTINCT c.customer_unique_id AS person, o.order_purchase_timestamp::DATE AS day
                   FROM shop_orders o JOIN order_customers c ON o.customer_id = c.customer_id)
        SELECT d.day, n.days, (SELECT count(DISTINCT person) FROM b WHERE b.day <= d.day AND b.day > d.day - n.days) AS buyers
        FROM (SELECT DISTINCT day FROM b) d, (VALUES (1), (7), (30), (365)) n(days)""").fetchall()
    exact = {(r[0], r[1]): r[2] for r in exact}
    got = {(r.day, r.days): r.buyers for r in jobs.active_buyers(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())
    daily = spark.createDataFrame([(date(2021, 1, d), f"u{(d + k) % 12}") for d in range(1, 29) for k in range(3)], "day date, person string")
    daily = daily.groupBy("day").agg({"person": "hll_sketch_agg"}).toDF("day", "buyers")
    assert buyers.buyers_between(daily, "2021-01-02", "2021-01-04").first()[0] == 5
    assert buyers.buyers_between(daily, "2022-01-02", "2022-01-04").first()[0] == 0


def spelling_groups(rows):
    """City name per stored spelling by comparing all names under a postcode prefix directly."""
    clean = {c: " ".join(c.lower().split()) for _, c, _ in rows}
    bare = {c: "".join(x for x in unicodedata.normalize("NFD", n) if not unicodedata.combining(x)) for c, n in clean.items()}
    root = {(s, bare[c]): (s, bare[c]) for s, c, _ in rows}

    def near(a, b):
        if abs(len(a) - len(b)) > 1 or a == b or min(len(a), len(b)) < 5:
            return False
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]

    under = defaultdict(set)
    for s, c, z in rows:
        under[s, z].add(bare[c])
    links = {((s, a), (s, b)) for (s, _), names in under.items() for a in names for b in names if near(a, b)}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    uses = Counter((root[s, bare[c]], clean[c]) for s, c, _ in rows)
    best = {}
    for (group, name), n in uses.items():
        best[group] = min(best.get(group, (0, "")), (-n, name))
    count = Counter((s, c) for s, c, _ in rows)
    return {(s, c, best[root[s, bare[c]]][1], n) for (s, c), n in count.items()}


@pytest.mark.parametrize("source", ["made up", "odd", "sf001"])
def test_city_spellings_share_the_most_used_name(spark, source, request):
    if source == "made up":
        places = [("AA", c, 1) for c in ("São Paulo", "sao paulo", " SAO  PAULO", "sao paulo", "sao pauli", "sao puli", "sao puly", "Itu", "Ita", "Itas")]
        places += [("AA", "sao paulq", 2), ("BB", "sao paulo", 1), ("AA", "漢字都市町", 1), ("AA", "漢字都市村", 1)]
        t = bundle(spark, order_customers=[("c", "u", z, c, s) for s, c, z in places[:5]], sellers=[("s", z, c, s) for s, c, z in places[5:9]],
                   geolocation=[(z, 0.0, 0.0, c, s) for s, c, z in places[9:]])
        got = cities.uniform_city_names(t)
    else:
        folder = request.getfixturevalue(source)
        places = duck(folder).execute(" UNION ALL ".join(
            f"SELECT {k}_state, {k}_city, {k}_zip_code_prefix FROM {n}" for k, n in
            (("customer", "order_customers"), ("seller", "sellers"), ("geolocation", "geolocation")))).fetchall()
        got = jobs.uniform_city_names(spark, folder)
    assert {tuple(r) for r in got.collect()} == spelling_groups(places)


def test_long_chain_is_one_group(spark):
    links = spark.createDataFrame([(f"{i:03}", f"{i + 1:03}") for i in range(60)] + [("x", "y"), ("z", "z")], "a string, b string")
    got = {r.node: r.root for r in connected_groups(links).collect()}
    assert got == {f"{i:03}": "000" for i in range(1, 61)} | {"y": "x"}
