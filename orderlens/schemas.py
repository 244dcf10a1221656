"""Declared schemas of the nine raw marketplace tables and the feature roles.

Timestamps are naive (``TimestampNTZType``) so that no session time zone or
daylight-saving rule shifts them. The ``lenght`` spelling in two product
columns is the export's own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S, I, D, TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "order_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S),
    ),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", D), ("freight_value", D),
    ),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", TS), ("review_answer_timestamp", TS),
    ),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I), ("product_weight_g", I),
        ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I),
    ),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", I), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
    "category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
}

# Status messages about orders, as they arrive. They are a log beside the export, not one of its tables.
ORDER_UPDATES_SCHEMA = _schema(
    ("update_id", T.LongType()), ("order_id", S), ("order_status", S), ("event_time", TS), ("arrived_at", TS),
    ("order_estimated_delivery_date", TS),
)

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SCHEMAS)

# Leading columns of the modelling table, before the features.
ID_COLUMNS = ("order_id", "customer_id", "customer_unique_id", "order_purchase_timestamp", "late")

# The 19 numeric features of the modelling table, in output order.
NUMERIC_FEATURES = (
    "estimated_delivery_days", "shipping_limit_days", "purchase_month", "purchase_dayofweek",
    "purchase_hour", "n_items", "n_distinct_products", "n_sellers", "price_total",
    "freight_total", "freight_ratio", "product_weight_g_total", "product_volume_cm3_total",
    "product_photos_qty_avg", "product_description_length_avg", "payment_installments_max",
    "payment_value_total", "geo_distance_km", "same_state",
)

# The 3 categorical features of the modelling table.
CATEGORICAL_FEATURES = ("customer_state", "seller_state", "payment_type")

# Extra numeric and categorical columns of the wider profiling table.
EXPLORATION_EXTRA_NUMERIC = (
    "shipping_limit_days_min", "shipping_limit_days_range", "n_unique_shipping_limits",
    "n_product_categories",
)
EXPLORATION_EXTRA_CATEGORICAL = ("customer_city", "seller_city", "primary_product_category")

EXPLORATION_NUMERIC = NUMERIC_FEATURES + EXPLORATION_EXTRA_NUMERIC
EXPLORATION_CATEGORICAL = CATEGORICAL_FEATURES + EXPLORATION_EXTRA_CATEGORICAL

# Columns recorded after purchase; they must never reach a feature table.
POST_PURCHASE_COLUMNS = (
    "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
)

TARGET = "late"
TIME_COLUMN = "order_purchase_timestamp"

# The country's bounding box for postcode points, bounds inclusive.
BOX_LAT = (-33.75, 5.27)
BOX_LNG = (-73.99, -34.79)

EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class FeatureSpec:
    """Column roles handed to the generic profiling and model operators."""

    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES
    target: str = TARGET
    time: str = TIME_COLUMN
    ids: tuple[str, ...] = field(default=("order_id", "customer_id", "customer_unique_id"))


MODEL_SPEC = FeatureSpec()
EXPLORATION_SPEC = FeatureSpec(numeric=EXPLORATION_NUMERIC, categorical=EXPLORATION_CATEGORICAL, ids=())
