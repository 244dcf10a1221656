"""Who comes back: retention by first purchase, and different buyers over any range of days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.tables import TableBundle

#: Binary logarithm of the buckets of a buyer sketch. At 14 its standard error is below 1%, and a day's sketch takes 16 KB at most.
SKETCH_BITS = 14


def _purchases(t: TableBundle) -> DataFrame:
    persons = t.order_customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    return t.shop_orders.select("customer_id", "order_purchase_timestamp").join(persons, "customer_id").select(
        F.col("customer_unique_id").alias("person"), F.to_date("order_purchase_timestamp").alias("day")
    )


def cohort_retention(t: TableBundle) -> DataFrame:
    """Repeat buying by month of first purchase, for every month up to the latest purchase.

    ``buyers`` bought in that very month; ``returned_share`` is the share of
    the cohort that had come back in any later month by then. Orders of one
    person and month count once before they meet, so an account with very
    many orders is no burden.
    """
    months = _purchases(t).select("person", F.trunc("day", "month").alias("month")).distinct()
    since = F.months_between("month", "cohort_month").cast("int")
    person = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("person"))).withColumn("months_since", since)
    first_return = F.min(F.when(F.col("months_since") > 0, F.col("months_since"))).over(Window.partitionBy("person"))
    seen = person.withColumn("_returns", first_return).groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("months_since") == F.col("_returns")).alias("_new")
    )
    cohorts = seen.where("months_since = 0").select("cohort_month", F.col("buyers").alias("persons"))
    latest = seen.agg(F.max(F.add_months("cohort_month", F.col("months_since")))).scalar()
    spine = cohorts.withColumn("months_since", F.explode(F.sequence(F.lit(0), F.months_between(latest, "cohort_month").cast("int"))))
    so_far = Window.partitionBy("cohort_month").orderBy("months_since")
    return spine.join(seen, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "persons", F.coalesce("buyers", F.lit(0)).alias("buyers"),
        (F.sum(F.coalesce("_new", F.lit(0))).over(so_far) / F.col("persons")).alias("returned_share"),
    )


def daily_buyers(t: TableBundle) -> DataFrame:
    """One summary per day with purchases: a mergeable sketch of the persons who bought."""
    return _purchases(t).groupBy("day").agg(F.hll_sketch_agg("person", F.lit(SKETCH_BITS)).alias("buyers"))


def buyers_between(daily: DataFrame, first: str, last: str) -> DataFrame:
    """Number of different buyers from one day to another, both included, from the daily summaries alone."""
    held = daily.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return held.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0)).alias("buyers"))


def active_buyers(daily: DataFrame, lengths: Sequence[int] = (1, 7, 30, 365)) -> DataFrame:
    """Different buyers in the last ``lengths`` days up to each day with purchases, from the daily summaries.

    Sketches of 1, 2, 4, ... days are each merged from two of half the length.
    Two of them, which may overlap, cover any range, so a range of a year
    costs as much as one of a week.
    """
    blocks, width, found = daily.select(F.col("day").alias("end"), "buyers"), 1, None
    ends = daily.select("day")
    for length in sorted(lengths):
        while 2 * width <= length:
            # A block of twice the length ends with this one or with the one as many days later.
            both = blocks.select(F.explode(F.array("end", F.date_add("end", width))).alias("end"), "buyers")
            blocks, width = both.groupBy("end").agg(F.hll_union_agg("buyers").alias("buyers")), 2 * width
        parts = blocks.select(F.explode(F.array_distinct(F.array("end", F.date_add("end", length - width)))).alias("day"), "buyers")
        counted = parts.join(ends, "day", "left_semi").groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"))
        counted = counted.select("day", F.lit(length).alias("days"), "buyers")
        found = counted if found is None else found.unionByName(counted)
    return found
