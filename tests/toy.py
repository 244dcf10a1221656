"""Small hand-built marketplace tables for edge-case tests."""

from datetime import datetime as dt

from orderlens.schemas import TABLE_NAMES, TABLE_SCHEMAS
from orderlens.sources.tables import TableBundle


def bundle(spark, **tables) -> TableBundle:
    frames = {}
    for name in TABLE_NAMES:
        rows = tables.get(name, [])
        frames[name] = spark.createDataFrame(rows, TABLE_SCHEMAS[name])
    return TableBundle(**frames)


def three_orders(spark) -> TableBundle:
    """Three midnight orders of 2018: two delivered (one late) and one cancelled."""
    def d(m, day):
        return dt(2018, m, day)

    return bundle(
        spark,
        shop_orders=[
            ("o1", "c1", "delivered", d(1, 1), d(1, 1), d(1, 2), d(1, 8), d(1, 10)),
            ("o2", "c2", "delivered", d(2, 1), d(2, 1), d(2, 2), d(2, 20), d(2, 10)),
            ("o3", "c3", "canceled", d(3, 1), None, None, None, d(3, 10)),
        ],
        order_items=[
            ("o1", 1, "p1", "s1", d(1, 5), 100.0, 10.0),
            ("o2", 1, "p2", "s2", d(2, 5), 50.0, 25.0),
            ("o3", 1, "p1", "s1", d(3, 5), 100.0, 10.0),
        ],
        products=[
            ("p1", "toys", 40, 500, 2, 500, 20, 10, 15),
            ("p2", "electronics", 55, 900, 4, 1500, 30, 15, 20),
        ],
        order_customers=[
            ("c1", "u1", 1000, "sp", "SP"), ("c2", "u2", 5000, "rj", "RJ"), ("c3", "u3", 1000, "sp", "SP"),
        ],
        sellers=[("s1", 1000, "sp", "SP"), ("s2", 9000, "ba", "BA")],
        order_payments=[
            ("o1", 1, "credit_card", 3, 110.0), ("o2", 1, "boleto", 1, 75.0), ("o3", 1, "credit_card", 1, 110.0),
        ],
        geolocation=[
            (1000, -23.5, -46.6, "sp", "SP"), (5000, -22.9, -43.2, "rj", "RJ"), (9000, -12.9, -38.5, "ba", "BA"),
        ],
    )
