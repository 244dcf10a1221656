"""Where and why deliveries are late: by route, by seller, and by what was known of the seller at purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import days_between, safe_div
from orderlens.operators.ordered import median_of, with_counts_up_to, with_running_totals
from orderlens.plans.features import late_label, primary_seller
from orderlens.sources.tables import TableBundle

BOUGHT, PROMISED = "order_purchase_timestamp", "order_estimated_delivery_date"
HANDED_OVER, ARRIVED = "order_delivered_carrier_date", "order_delivered_customer_date"
UNKNOWN = "missing"


def promise_padding_by_route(t: TableBundle, on_time_target: float = 0.95, min_n: int = 100) -> DataFrame:
    """Per route from seller to customer state: late rate, median promised and actual days, and missing padding.

    ``padding_days`` is the smallest observed delay that at least
    ``on_time_target`` of the route's orders keep: moving all its promises by
    that much would have made them punctual. Routes with fewer than ``min_n``
    orders are left out; an unknown state is the level 'missing'.
    """
    sellers = t.sellers.select(F.col("seller_id").alias("primary_seller_id"), "seller_state")
    orders = (
        late_label(t.shop_orders, ARRIVED).join(primary_seller(t.order_items), "order_id", "left")
        .join(sellers, "primary_seller_id", "left").join(t.order_customers.select("customer_id", "customer_state"), "customer_id", "left")
        .select(*[F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in ("seller_state", "customer_state")],
                days_between(BOUGHT, PROMISED).alias("promised"), days_between(BOUGHT, ARRIVED).alias("actual"),
                days_between(PROMISED, ARRIVED).alias("delay"))
    )
    route = ["seller_state", "customer_state"]
    ranked = with_counts_up_to(orders.unpivot(route, ["promised", "actual", "delay"], "measure", "days"), [*route, "measure"], "days")
    found = ranked.where(F.col("n_total") >= min_n).groupBy(*route, "measure").agg(
        F.max("n_total").alias("orders"), median_of("days").alias("median"),
        F.min(F.when(F.col("n_upto") / F.col("n_total") >= on_time_target, F.col("days"))).alias("padding"),
        F.coalesce(F.max(F.when(F.col("days") <= 0, F.col("n_upto"))), F.lit(0)).alias("in_time"),
    )

    def pick(measure: str, column: str):
        return F.max(F.when(F.col("measure") == measure, F.col(column)))

    return found.groupBy(*route).agg(
        F.max("orders").alias("orders"), ((F.max("orders") - pick("delay", "in_time")) / F.max("orders")).alias("late_rate"),
        pick("promised", "median").alias("promised_days"), pick("actual", "median").alias("actual_days"),
        pick("delay", "padding").alias("padding_days"),
    )


def late_delivery_causes(t: TableBundle) -> DataFrame:
    """Per primary seller, whether late orders were handed over too late or held up by the carrier.

    An order misses its hand-over when the carrier gets it after the latest
    ship-by time of its lines; without either time that is unknown. Orders
    without a seller stand together under NULL.
    """
    lines = t.order_items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.max("shipping_limit_date").alias("_ship_by"))
    orders = (
        late_label(t.shop_orders, HANDED_OVER, ARRIVED).join(primary_seller(t.order_items), "order_id", "left")
        .join(lines, "order_id", "left")
        .select("primary_seller_id", (F.col("late") == 1).alias("late"), (F.col(HANDED_OVER) > F.col("_ship_by")).alias("missed"),
                days_between(HANDED_OVER, ARRIVED).alias("transit"))
    )
    transit = with_counts_up_to(orders, ["primary_seller_id"], "transit").groupBy(F.col("primary_seller_id").alias("_seller")).agg(
        median_of("transit").alias("median_transit_days")
    )
    missed, late = F.col("missed"), F.col("late")
    causes = orders.groupBy("primary_seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(late).alias("late_orders"), F.count_if(late & missed).alias("late_by_seller"),
        F.count_if(late & ~missed).alias("late_by_carrier"), F.count_if(late & missed.isNull()).alias("late_unknown"),
        F.avg(missed.cast("double")).alias("missed_handover_share"),
    )
    return causes.join(transit, F.col("primary_seller_id").eqNullSafe(F.col("_seller")), "left").drop("_seller")


def late_rate_subtotals(exploration: DataFrame) -> DataFrame:
    """Late rates by customer state, product category and purchase month, with all subtotals.

    NULL in one of the three columns means all of its values; unknown ones are
    the level 'missing'. Orders are first counted per combination, so only
    these counts are repeated for the eight groupings.
    """
    keys = ["customer_state", "primary_product_category", "month"]
    cells = exploration.groupBy(
        *[F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in keys[:2]], F.trunc(F.to_date(BOUGHT), "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("late") == 1).alias("late_orders"))
    base = cells.agg(F.sum("late_orders") / F.sum("orders")).scalar()
    sums = cells.cube(*keys).agg(F.sum("orders").alias("orders"), F.sum("late_orders").alias("late_orders")).where("orders > 0")
    rate = F.col("late_orders") / F.col("orders")
    return sums.select(*keys, "orders", "late_orders", rate.alias("late_rate"), safe_div(rate, base).alias("lift_vs_base"))


def seller_track_record(t: TableBundle, days: int = 30) -> DataFrame:
    """What was known of each order's primary seller at its purchase: workload, late rate and latest delivery.

    Purchases and deliveries form one timeline per seller, on which each order
    asks twice: at its purchase and ``days`` x 24 hours before. The answers are
    differences of running counts over all timelines in one global order, so
    a seller with very many orders is spread over tasks. What happens at the
    very moment of the purchase does not count.
    """
    seller = "primary_seller_id"
    orders = t.shop_orders.select("order_id", "order_status", "customer_id", BOUGHT, PROMISED, ARRIVED)
    orders = orders.join(primary_seller(t.order_items), "order_id", "left")
    known = late_label(orders, ARRIVED, seller).where(F.col(seller).isNotNull())
    # Questions (0) stand before events (1) of the same time.
    purchases = F.array(*[
        F.struct(at.alias("time"), F.lit(kind).alias("event"), F.lit(name).alias("asks"))
        for at, kind, name in ((F.col(BOUGHT), 1, None), (F.col(BOUGHT), 0, "now"), (F.col(BOUGHT) - F.expr(f"INTERVAL {24 * days} HOURS"), 0, "earlier"))
    ])
    none = F.lit(None)
    line = orders.where(F.col(seller).isNotNull()).select(seller, "order_id", F.inline(purchases)).select(
        "*", F.col("event").alias("bought"), F.lit(0).alias("delivered"), F.lit(0).alias("late"),
        F.struct(F.col(seller).alias("seller"), none.cast("timestamp_ntz").alias("at"), none.cast("string").alias("order"), none.cast("int").alias("late")).alias("last"),
    ).unionByName(known.select(
        seller, "order_id", F.greatest(BOUGHT, ARRIVED).alias("time"), F.lit(1).alias("event"), none.cast("string").alias("asks"),
        F.lit(0).alias("bought"), F.lit(1).alias("delivered"), "late",
        F.struct(F.col(seller).alias("seller"), F.col(ARRIVED).alias("at"), F.col("order_id").alias("order"), "late").alias("last"),
    ))
    totals = {f"_{c}": F.col(c) for c in ("bought", "delivered", "late")}
    # Sellers rise along the order, so the greatest entry so far is the present seller's latest delivery.
    running = with_running_totals(line, [seller, "time", "event", "order_id", "asks"], totals, position=None, maxima={"_last": F.col("last")})
    before = running.groupBy(seller).agg(*[F.min(F.col(f"_{c}") - F.col(c)).alias(f"_before_{c}") for c in ("delivered", "late")])

    def at(name: str, column: str):
        return F.max(F.when(F.col("asks") == name, F.col(column)))

    answers = running.where(F.col("asks").isNotNull()).groupBy("order_id", seller).agg(
        (at("now", "_bought") - at("earlier", "_bought")).alias("orders_30d"), at("now", "_delivered").alias("_delivered"),
        at("now", "_late").alias("_late"), at("now", "_last").alias("_last"),
    ).join(before, seller)
    known_deliveries = F.col("_delivered") - F.col("_before_delivered")
    answers = answers.select(
        "order_id", "orders_30d", known_deliveries.alias("known_deliveries"),
        safe_div((F.col("_late") - F.col("_before_late")).cast("double"), known_deliveries).alias("known_late_rate"),
        F.col("_last.late").alias("last_delivery_late"),
    )
    return orders.select("order_id", seller).join(answers, "order_id", "left")
