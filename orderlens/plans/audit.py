"""Audit of a raw export: rows without their counterpart, with missing or misordered times, or off the map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.plans.features import DELIVERED
from orderlens.schemas import BOX_LAT, BOX_LNG, TABLE_SCHEMAS
from orderlens.sources.tables import TableBundle

#: Per checked table: check -> (column, table and column in which its value must occur).
COUNTERPARTS = {
    "shop_orders": {
        "order_without_customer": ("customer_id", "order_customers", "customer_id"),
        "order_without_lines": ("order_id", "order_items", "order_id"),
        "order_without_payment": ("order_id", "order_payments", "order_id"),
    },
    "order_items": {
        "line_without_order": ("order_id", "shop_orders", "order_id"),
        "line_without_product": ("product_id", "products", "product_id"),
        "line_without_seller": ("seller_id", "sellers", "seller_id"),
    },
    "order_payments": {"payment_without_order": ("order_id", "shop_orders", "order_id")},
    "order_reviews": {"review_without_order": ("order_id", "shop_orders", "order_id")},
    "products": {"category_without_translation": ("product_category_name", "category_translation", "product_category_name")},
}


def _conditions() -> dict[str, dict[str, Column]]:
    """Per checked table: check -> condition on the row alone."""
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    return {
        "shop_orders": {
            "delivered_without_date": (F.col("order_status") == DELIVERED) & F.col("order_delivered_customer_date").isNull(),
            "carrier_before_approval": F.col("order_delivered_carrier_date") < F.col("order_approved_at"),
        },
        "geolocation": {"point_outside_box": ~F.coalesce(lat.between(*BOX_LAT) & lng.between(*BOX_LNG), F.lit(False))},
    }


def failing_rows(t: TableBundle, name: str) -> DataFrame:
    """The rows of one table that fail a check, once per check, with the check's name in ``check``.

    Each check marks the rows, so the table is read once. A NULL id has no
    counterpart; a product without a category needs no translation.
    """
    rows, failed = t.table(name), dict(_conditions().get(name, {}))
    columns = rows.columns
    for check, (column, other, key) in COUNTERPARTS.get(name, {}).items():
        known = t.table(other).select(F.col(key).alias(column)).where(F.col(column).isNotNull()).distinct()
        rows = rows.join(known.withColumn(f"_{check}", F.lit(True)), column, "left")
        failed[check] = F.col(f"_{check}").isNull()
        if check == "category_without_translation":
            failed[check] &= F.col(column).isNotNull()
    names = F.array_compact(F.array(*[F.when(failing, F.lit(check)) for check, failing in failed.items()]))
    return rows.select(*columns, F.explode(names).alias("check"))


def audit_raw_tables(t: TableBundle, out_folder: str) -> DataFrame:
    """Write the failing rows of every check to ``out_folder/<table>/check=<check>`` and count them.

    One row per check, also if nothing fails: the rows of the checked table
    and those that fail, repeated rows each counted.
    """
    spark, conditions, report = t.shop_orders.sparkSession, _conditions(), None
    for name in [*COUNTERPARTS, "geolocation"]:
        path = f"{out_folder.rstrip('/')}/{name}"
        failing_rows(t, name).write.mode("overwrite").partitionBy("check").parquet(path)
        written = read_failing_rows(spark, out_folder, name).groupBy("check").agg(F.count(F.lit(1)).alias("_failed"))
        checks = [*conditions.get(name, {}), *COUNTERPARTS.get(name, {})]
        size = t.table(name).agg(F.count(F.lit(1)).alias("rows")).select("rows", F.explode(F.array(*map(F.lit, checks))).alias("check"))
        part = size.join(F.broadcast(written), "check", "left").select("check", "rows", F.coalesce("_failed", F.lit(0)).alias("failed"))
        report = part if report is None else report.unionByName(part)
    return report


def read_failing_rows(spark, out_folder: str, name: str) -> DataFrame:
    """The failing rows of one table as :func:`audit_raw_tables` wrote them; none if all its rows passed."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLE_SCHEMAS[name].fields)
    return spark.read.schema(f"{schema}, check string").parquet(f"{out_folder.rstrip('/')}/{name}")
