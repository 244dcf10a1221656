"""Loading the raw tables from CSV or Parquet with declared schemas."""

import pytest

from orderlens.schemas import TABLE_NAMES, TABLE_SCHEMAS
from orderlens.sources.tables import ingest_raw_tables, load_tables
from orderlens.session import new_run_dir


def _write_csv(path, header, rows):
    text = "\ufeff" + ",".join(header) + "\r\n" + "".join(",".join(r) + "\r\n" for r in rows)
    path.write_text(text, encoding="utf-8")


def test_csv_is_read_by_name_with_blank_timestamps(spark, tmp_path, sf001):
    for name in TABLE_NAMES:
        if name != "shop_orders":
            spark.read.parquet(f"{sf001}/{name}.parquet").limit(5).toPandas().to_csv(tmp_path / f"{name}.csv", index=False)
    header = ["order_status", "order_id", "extra", "customer_id", "order_purchase_timestamp", "order_approved_at",
              "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]
    _write_csv(tmp_path / "shop_orders.csv", header, [
        ["delivered", " A1 ", "x", "c1", "2018-01-02 10:00:00", "", "  ", "2018-01-09 12:00:00", "2018-01-10 00:00:00"],
    ])
    t = load_tables(spark, str(tmp_path))
    row = t.shop_orders.first()
    assert t.shop_orders.schema == TABLE_SCHEMAS["shop_orders"]
    assert row["order_id"] == " A1 " and row["order_approved_at"] is None and row["order_delivered_carrier_date"] is None
    assert str(row["order_purchase_timestamp"]) == "2018-01-02 10:00:00"
    assert t.order_items.schema == TABLE_SCHEMAS["order_items"]


def test_missing_tables_are_listed_together(spark, tmp_path):
    (tmp_path / "shop_orders.csv").write_text("order_id\n1\n")
    with pytest.raises(FileNotFoundError) as err:
        load_tables(spark, str(tmp_path))
    for name in TABLE_NAMES[1:]:
        assert name in str(err.value)


def test_ingest_reports_and_writes_every_table(spark, sf001):
    out = new_run_dir(spark, "test-ingest")
    report = {r["table"]: (r["rows"], r["columns"]) for r in ingest_raw_tables(spark, sf001, out).collect()}
    assert set(report) == set(TABLE_NAMES)
    for name in TABLE_NAMES:
        assert report[name][0] == spark.read.parquet(f"{sf001}/{name}.parquet").count()
        assert report[name][1] == len(TABLE_SCHEMAS[name].fields)
        assert spark.read.parquet(f"{out}/{name}").schema == TABLE_SCHEMAS[name]
