"""Order-level feature tables built only from what is known at purchase time.

Line and payment tables are reduced to one row per order *before* they are
joined to orders, so every join below is one-to-one on its key. Small
dimension tables (postcode centroids, category names) are bounded by the
postcode system and the category catalogue; they are broadcast after a row
count confirms the bound. Sellers and products are left to adaptive
execution, which broadcasts them only when the measured shuffle output is
small and otherwise splits skewed seller keys in a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import days_between, exact_avg, exact_sum, haversine_km, three_valued_equal
from orderlens.schemas import (
    BOX_LAT,
    BOX_LNG,
    CATEGORICAL_FEATURES,
    EXPLORATION_CATEGORICAL,
    EXPLORATION_NUMERIC,
    ID_COLUMNS,
    NUMERIC_FEATURES,
)
from orderlens.session import broadcast_if_small
from orderlens.sources.tables import TableBundle

DELIVERED = "delivered"


# ---------------------------------------------------------------- orders


def with_known_delivery(orders: DataFrame) -> DataFrame:
    """Delivered orders whose delivery date and promise are known."""
    return orders.where(
        (F.col("order_status") == DELIVERED)
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )


def late_label(orders: DataFrame, *also: str) -> DataFrame:
    """Delivered orders with a delivery date and a promise, labelled late, with further columns if named.

    ``late`` is 1 when the delivery instant is strictly after the promised
    instant. The promise is a midnight, so delivery during the promised day
    is late and delivery exactly at midnight is on time.
    """
    return with_known_delivery(orders).select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_estimated_delivery_date",
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).cast("int").alias("late"), *also,
    )


def purchase_time_columns() -> list[Column]:
    """Calendar features of the naive purchase time and the promised window in days."""
    ts = F.col("order_purchase_timestamp")
    return [
        F.month(ts).alias("purchase_month"),
        F.weekday(ts).alias("purchase_dayofweek"),  # Monday = 0
        F.hour(ts).alias("purchase_hour"),
        days_between(ts, "order_estimated_delivery_date").alias("estimated_delivery_days"),
    ]


def purchase_time_features(orders: DataFrame) -> DataFrame:
    """Month, weekday (Monday = 0), hour and promised window for every order."""
    return orders.select("order_id", *purchase_time_columns())


# ---------------------------------------------------------------- products


def product_categories(products: DataFrame, translation: DataFrame, fallback: str | None = "unknown") -> DataFrame:
    """Products with an English category name.

    When a product's category has no translation the fallback label is used,
    or with ``fallback=None`` the untranslated name. A NULL name never matches.
    """
    names = broadcast_if_small(translation.select("product_category_name", "product_category_name_english"))
    joined = products.join(names, "product_category_name", "left")
    english = F.col("product_category_name_english")
    other = F.lit(fallback) if fallback is not None else F.col("product_category_name")
    return joined.select("product_id", "product_category_name", F.coalesce(english, other).alias("category"))


# ---------------------------------------------------------------- lines


def _first_non_null(value: str, line: str = "order_item_id") -> Column:
    """The ``value`` of the lowest-numbered line whose ``value`` is known.

    Lines without a number sort after numbered ones; the value itself breaks
    ties so the pick never depends on row order.
    """
    v = F.col(value)
    key = F.when(v.isNotNull(), F.struct(F.col(line).isNull(), F.col(line), v))
    return F.min_by(v, key)


def _line_rollup(items: DataFrame, products: DataFrame, categories: DataFrame | None) -> DataFrame:
    """Per-order aggregates of lines joined to product attributes.

    Distinct counts use ``collect_set`` inside the one per-order aggregate:
    an order's basket is bounded, and this avoids the row expansion that
    several ``count(DISTINCT)`` columns would add before the shuffle.
    """
    prod = products.select(
        "product_id",
        F.col("product_weight_g").cast("double").alias("_weight"),
        (F.col("product_length_cm").cast("double") * F.col("product_height_cm").cast("double")
         * F.col("product_width_cm").cast("double")).alias("_volume"),
        F.col("product_photos_qty").cast("double").alias("_photos"),
        F.col("product_description_lenght").cast("double").alias("_desc_len"),
    )
    if categories is not None:
        prod = prod.join(categories.select("product_id", "category"), "product_id", "left")
    lines = items.where(F.col("order_id").isNotNull()).join(prod, "product_id", "left")
    aggs = [
        F.count("order_item_id").alias("n_items"),
        F.size(F.collect_set("product_id")).cast("bigint").alias("n_distinct_products"),
        F.size(F.collect_set("seller_id")).cast("bigint").alias("n_sellers"),
        F.coalesce(exact_sum("price"), F.lit(0.0)).alias("price_total"),
        F.coalesce(exact_sum("freight_value"), F.lit(0.0)).alias("freight_total"),
        F.sum("_weight").alias("product_weight_g_total"),
        F.sum("_volume").alias("product_volume_cm3_total"),
        F.avg("_photos").alias("product_photos_qty_avg"),
        F.avg("_desc_len").alias("product_description_length_avg"),
        F.max("shipping_limit_date").alias("shipping_limit_max"),
        _first_non_null("seller_id").alias("primary_seller_id"),
    ]
    if categories is not None:
        aggs += [
            F.min("shipping_limit_date").alias("shipping_limit_min"),
            F.size(F.collect_set("shipping_limit_date")).cast("bigint").alias("n_unique_shipping_limits"),
            F.nullif(F.size(F.collect_set("category")), F.lit(0)).cast("bigint").alias("n_product_categories"),
            _first_non_null("category").alias("primary_product_category"),
        ]
    out = lines.groupBy("order_id").agg(*aggs)
    return out.withColumn(
        "freight_ratio", F.col("freight_total") / (F.col("price_total") + F.lit(1.0))
    )


ITEM_FEATURE_COLUMNS = (
    "order_id", "n_items", "n_distinct_products", "n_sellers", "price_total", "freight_total",
    "freight_ratio", "product_weight_g_total", "product_volume_cm3_total", "product_photos_qty_avg",
    "product_description_length_avg", "shipping_limit_max",
)
EXTENDED_ITEM_COLUMNS = ITEM_FEATURE_COLUMNS + (
    "shipping_limit_min", "n_unique_shipping_limits", "n_product_categories",
)


def order_item_features(items: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order of the line table: counts, money, freight ratio, size and text features."""
    return _line_rollup(items, products, None).select(*ITEM_FEATURE_COLUMNS)


def order_item_features_extended(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Line roll-up for profiling: adds ship-by spread and distinct categories per order."""
    cats = product_categories(products, translation, fallback=None)
    return _line_rollup(items, products, cats).select(*EXTENDED_ITEM_COLUMNS)


def primary_seller(items: DataFrame) -> DataFrame:
    """Seller of each order's lowest-numbered line that names a seller."""
    return (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id").agg(_first_non_null("seller_id").alias("primary_seller_id"))
    )


def primary_product_category(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Category of each order's lowest-numbered line that has one (English, else untranslated)."""
    cats = product_categories(products, translation, fallback=None).select("product_id", "category")
    return (
        items.where(F.col("order_id").isNotNull()).join(cats, "product_id", "left")
        .groupBy("order_id").agg(_first_non_null("category").alias("primary_product_category"))
    )


# ---------------------------------------------------------------- payments


def _dominant_type() -> Column:
    """Type of the largest single payment; NULL amounts rank last, then lowest sequence."""
    t, v = F.col("payment_type"), F.col("payment_value")
    key = F.when(t.isNotNull(), F.struct(v.isNull(), -v, F.col("payment_sequential"), t))
    return F.min_by(t, key)


def payment_features(payments: DataFrame) -> DataFrame:
    """Amount paid over all payment rows and the most instalments on any one row."""
    return (
        payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
            F.coalesce(exact_sum("payment_value"), F.lit(0.0)).alias("payment_value_total"),
            F.max("payment_installments").alias("payment_installments_max"),
        )
    )


def dominant_payment_type(payments: DataFrame) -> DataFrame:
    """Type of each order's largest single payment (not of the largest total per type)."""
    return payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        _dominant_type().alias("payment_type")
    )


def _payment_rollup(payments: DataFrame) -> DataFrame:
    return payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max("payment_installments").cast("double").alias("payment_installments_max"),
        F.coalesce(exact_sum("payment_value"), F.lit(0.0)).alias("payment_value_total"),
        _dominant_type().alias("payment_type"),
    )


# ---------------------------------------------------------------- geography


def zip_centroids(geolocation: DataFrame, lat_box=BOX_LAT, lng_box=BOX_LNG) -> DataFrame:
    """Mean coordinates per postcode prefix over points inside the bounding box.

    Repeated identical points each count. The result has at most one row per
    possible prefix, which bounds its size independently of the data volume.
    """
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    return (
        geolocation.where(lat.between(*lat_box) & lng.between(*lng_box))
        .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
        .agg(exact_avg(lat).alias("lat"), exact_avg(lng).alias("lng"))
    )


def _attach_geo(orders: DataFrame, customers: DataFrame, sellers: DataFrame, centroids: DataFrame,
                seller_col: str = "primary_seller_id", keep_cities: bool = False) -> DataFrame:
    """Join person, customer and seller places, centroids, distance and same-state flag."""
    cust_cols = ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_state"]
    if keep_cities:
        cust_cols.append("customer_city")
    sell_cols = [
        F.col("seller_id").alias(seller_col), "seller_zip_code_prefix", "seller_state",
    ]
    if keep_cities:
        sell_cols.append("seller_city")
    cent = broadcast_if_small(centroids)
    c_cent = cent.select(
        F.col("zip_code_prefix").alias("customer_zip_code_prefix"),
        F.col("lat").alias("_c_lat"), F.col("lng").alias("_c_lng"),
    )
    s_cent = cent.select(
        F.col("zip_code_prefix").alias("seller_zip_code_prefix"),
        F.col("lat").alias("_s_lat"), F.col("lng").alias("_s_lng"),
    )
    out = (
        orders.join(customers.select(*cust_cols), "customer_id", "left")
        .join(sellers.select(*sell_cols), seller_col, "left")
        .join(c_cent, "customer_zip_code_prefix", "left")
        .join(s_cent, "seller_zip_code_prefix", "left")
    )
    return out.withColumn(
        "geo_distance_km", haversine_km("_c_lat", "_c_lng", "_s_lat", "_s_lng")
    ).withColumn("same_state", three_valued_equal("customer_state", "seller_state"))


def geo_distance(t: TableBundle) -> DataFrame:
    """Per order: distance between customer and primary-seller centroids, and same-state flag."""
    orders = t.shop_orders.select("order_id", "customer_id")
    seller = primary_seller(t.order_items)
    joined = _attach_geo(
        orders.join(seller, "order_id", "left"), t.order_customers, t.sellers, zip_centroids(t.geolocation)
    )
    return joined.select("order_id", "customer_state", "seller_state", "geo_distance_km", "same_state")


# ---------------------------------------------------------------- modelling tables


def _order_base(t: TableBundle, extended: bool) -> DataFrame:
    return _with_features(t, late_label(t.shop_orders), extended)


def _with_features(t: TableBundle, orders: DataFrame, extended: bool = False) -> DataFrame:
    """``orders`` with all that was known at their purchase."""
    labelled = orders.select("*", *purchase_time_columns())
    if extended:
        lines = _line_rollup(
            t.order_items, t.products, product_categories(t.products, t.category_translation, fallback=None)
        )
    else:
        lines = _line_rollup(t.order_items, t.products, None)
    joined = labelled.join(lines, "order_id", "left").join(_payment_rollup(t.order_payments), "order_id", "left")
    joined = joined.withColumn(
        "shipping_limit_days", days_between("order_purchase_timestamp", "shipping_limit_max")
    )
    if extended:
        joined = joined.withColumn(
            "shipping_limit_days_min", days_between("order_purchase_timestamp", "shipping_limit_min")
        ).withColumn(
            "shipping_limit_days_range", F.col("shipping_limit_days") - F.col("shipping_limit_days_min")
        )
    return _attach_geo(
        joined, t.order_customers, t.sellers, zip_centroids(t.geolocation), keep_cities=extended
    )


def build_delivery_dataset(t: TableBundle) -> DataFrame:
    """The modelling table: one row per delivered order, a late label and purchase-time features.

    Approval, carrier and delivery times never reach the output; an order
    without lines or payments keeps its row with NULL in those features.
    """
    base = _order_base(t, extended=False)
    return base.select(
        *ID_COLUMNS,
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
        *CATEGORICAL_FEATURES,
    )


def build_open_orders(t: TableBundle) -> DataFrame:
    """Orders still on their way, with the features of the modelling table.

    Canceled and unavailable orders will not arrive and are left out. An order
    without lines, payments or customer keeps its row with NULL there.
    """
    closed = F.col("order_status").isin(DELIVERED, "canceled", "unavailable")
    orders = t.shop_orders.where(~closed).select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_estimated_delivery_date"
    )
    return _with_features(t, orders).select(
        "order_id", "customer_unique_id", "primary_seller_id", "order_status", "order_purchase_timestamp", "order_estimated_delivery_date",
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES], *CATEGORICAL_FEATURES,
    )


def build_exploration_dataset(t: TableBundle) -> DataFrame:
    """The wider profiling table: modelling features plus ship-by spread, categories and cities, no ids."""
    base = _order_base(t, extended=True)
    return base.select(
        "order_purchase_timestamp", "late",
        *[F.col(c).cast("double").alias(c) for c in EXPLORATION_NUMERIC],
        *EXPLORATION_CATEGORICAL,
    )


def restrict_to_person(t: TableBundle, customer_unique_id: str) -> TableBundle:
    """The tables cut down to one person's orders, for scoring that person alone.

    The person's customer ids and order ids are usually small sets, so the
    order, line and payment tables are filtered with broadcast semi-joins
    once a row count confirms the sets are small (a reseller account may not
    be); the feature build then touches only those orders.
    """
    customers = t.order_customers.where(F.col("customer_unique_id").cast("string") == F.lit(str(customer_unique_id)))
    orders = t.shop_orders.join(broadcast_if_small(customers.select("customer_id").distinct()), "customer_id",
                                "left_semi")
    keys = broadcast_if_small(orders.select("order_id").distinct())
    return TableBundle(
        shop_orders=orders, order_customers=customers,
        order_items=t.order_items.join(keys, "order_id", "left_semi"),
        order_payments=t.order_payments.join(keys, "order_id", "left_semi"),
        order_reviews=t.order_reviews, products=t.products, sellers=t.sellers, geolocation=t.geolocation,
        category_translation=t.category_translation,
    )
