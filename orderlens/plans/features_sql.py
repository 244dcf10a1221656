"""Independent DuckDB statements of the order-level feature tables.

The views are the raw tables under their own names. ``DELIVERY_CTE`` and
``EXPLORATION_CTE`` build the two modelling tables and are reused by the
profiling statements.
"""

_DAYS = "((epoch_us({b}) - epoch_us({a})) / 86400e6)"


def _days(a: str, b: str) -> str:
    return _DAYS.format(a=a, b=b)


_LINES = """
cat_u AS (
  SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name) AS category
  FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
),
lines AS (
  SELECT i.*, p.product_weight_g::DOUBLE AS w,
         p.product_length_cm::DOUBLE * p.product_height_cm::DOUBLE * p.product_width_cm::DOUBLE AS vol,
         p.product_photos_qty::DOUBLE AS photos, p.product_description_lenght::DOUBLE AS dlen, cu.category
  FROM order_items i LEFT JOIN products p ON i.product_id = p.product_id
  LEFT JOIN cat_u cu ON i.product_id = cu.product_id
  WHERE i.order_id IS NOT NULL
),
first_seller AS (
  SELECT order_id, seller_id AS primary_seller_id FROM (
    SELECT order_id, seller_id, row_number() OVER (PARTITION BY order_id
           ORDER BY order_item_id IS NULL, order_item_id, seller_id) AS rn
    FROM lines WHERE seller_id IS NOT NULL) WHERE rn = 1
),
first_cat AS (
  SELECT order_id, category AS primary_product_category FROM (
    SELECT order_id, category, row_number() OVER (PARTITION BY order_id
           ORDER BY order_item_id IS NULL, order_item_id, category) AS rn
    FROM lines WHERE category IS NOT NULL) WHERE rn = 1
),
items AS (
  SELECT l.order_id,
         CAST(count(order_item_id) AS BIGINT) AS n_items,
         CAST(count(DISTINCT product_id) AS BIGINT) AS n_distinct_products,
         CAST(count(DISTINCT seller_id) AS BIGINT) AS n_sellers,
         coalesce(sum(price), 0) AS price_total,
         coalesce(sum(freight_value), 0) AS freight_total,
         coalesce(sum(freight_value), 0) / (coalesce(sum(price), 0) + 1) AS freight_ratio,
         sum(w) AS product_weight_g_total, sum(vol) AS product_volume_cm3_total,
         avg(photos) AS product_photos_qty_avg, avg(dlen) AS product_description_length_avg,
         max(shipping_limit_date) AS shipping_limit_max,
         min(shipping_limit_date) AS shipping_limit_min,
         CAST(count(DISTINCT shipping_limit_date) AS BIGINT) AS n_unique_shipping_limits,
         CAST(nullif(count(DISTINCT category), 0) AS BIGINT) AS n_product_categories
  FROM lines l GROUP BY l.order_id
),
pays AS (
  SELECT order_id, coalesce(sum(payment_value), 0) AS payment_value_total,
         max(payment_installments) AS payment_installments_max
  FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id
),
dom AS (
  SELECT order_id, payment_type FROM (
    SELECT order_id, payment_type, row_number() OVER (PARTITION BY order_id
           ORDER BY payment_value IS NULL, payment_value DESC, payment_sequential, payment_type) AS rn
    FROM order_payments WHERE order_id IS NOT NULL AND payment_type IS NOT NULL) WHERE rn = 1
),
cent AS (
  SELECT geolocation_zip_code_prefix AS zip_code_prefix, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM geolocation
  WHERE geolocation_lat BETWEEN -33.75 AND 5.27 AND geolocation_lng BETWEEN -73.99 AND -34.79
  GROUP BY geolocation_zip_code_prefix
)
"""

_ORDER_WIDE = """
labelled AS (
  SELECT order_id, customer_id, order_purchase_timestamp, order_estimated_delivery_date,
         CAST(order_delivered_customer_date > order_estimated_delivery_date AS INTEGER) AS late
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL
),
wide AS (
  SELECT o.*, c.customer_unique_id, c.customer_state, c.customer_city, s.seller_state, s.seller_city,
         i.*, p.payment_value_total, p.payment_installments_max, d.payment_type,
         fc.primary_product_category, cc.lat AS clat, cc.lng AS clng, sc.lat AS slat, sc.lng AS slng
  FROM labelled o
  LEFT JOIN items i ON o.order_id = i.order_id
  LEFT JOIN pays p ON o.order_id = p.order_id
  LEFT JOIN dom d ON o.order_id = d.order_id
  LEFT JOIN first_seller fs ON o.order_id = fs.order_id
  LEFT JOIN first_cat fc ON o.order_id = fc.order_id
  LEFT JOIN order_customers c ON o.customer_id = c.customer_id
  LEFT JOIN sellers s ON fs.primary_seller_id = s.seller_id
  LEFT JOIN cent cc ON c.customer_zip_code_prefix = cc.zip_code_prefix
  LEFT JOIN cent sc ON s.seller_zip_code_prefix = sc.zip_code_prefix
),
geo AS (
  SELECT wide.*,
         CASE WHEN clat IS NULL OR slat IS NULL THEN NULL ELSE
           2 * 6371.0 * asin(sqrt(least(1.0,
             pow(sin(radians(slat - clat) / 2), 2)
             + cos(radians(clat)) * cos(radians(slat)) * pow(sin(radians(slng - clng) / 2), 2)))) END AS geo_distance_km,
         CASE WHEN customer_state IS NULL OR seller_state IS NULL THEN NULL
              WHEN customer_state = seller_state THEN 1.0 ELSE 0.0 END AS same_state
  FROM wide
)
"""

_NUMERIC = """
  {days_est}::DOUBLE AS estimated_delivery_days,
  {days_ship}::DOUBLE AS shipping_limit_days,
  month(order_purchase_timestamp)::DOUBLE AS purchase_month,
  (isodow(order_purchase_timestamp) - 1)::DOUBLE AS purchase_dayofweek,
  hour(order_purchase_timestamp)::DOUBLE AS purchase_hour,
  n_items::DOUBLE AS n_items, n_distinct_products::DOUBLE AS n_distinct_products, n_sellers::DOUBLE AS n_sellers,
  price_total, freight_total, freight_ratio, product_weight_g_total, product_volume_cm3_total,
  product_photos_qty_avg, product_description_length_avg,
  payment_installments_max::DOUBLE AS payment_installments_max, payment_value_total,
  geo_distance_km, same_state
""".format(
    days_est=_days("order_purchase_timestamp", "order_estimated_delivery_date"),
    days_ship=_days("order_purchase_timestamp", "shipping_limit_max"),
)

DELIVERY_CTE = "WITH " + _LINES + "," + _ORDER_WIDE + """,
delivery AS (
  SELECT order_id, customer_id, customer_unique_id, order_purchase_timestamp, late,
""" + _NUMERIC + """,
         customer_state, seller_state, payment_type
  FROM geo
)
"""

EXPLORATION_CTE = "WITH " + _LINES + "," + _ORDER_WIDE + """,
exploration AS (
  SELECT order_purchase_timestamp, late,
""" + _NUMERIC + """,
         {ship_min}::DOUBLE AS shipping_limit_days_min,
         ({ship_max} - {ship_min})::DOUBLE AS shipping_limit_days_range,
         n_unique_shipping_limits::DOUBLE AS n_unique_shipping_limits,
         n_product_categories::DOUBLE AS n_product_categories,
         customer_state, seller_state, payment_type, customer_city, seller_city, primary_product_category
  FROM geo
)
""".format(
    ship_min=_days("order_purchase_timestamp", "shipping_limit_min"),
    ship_max=_days("order_purchase_timestamp", "shipping_limit_max"),
)

BUILD_DELIVERY_DATASET_SQL = DELIVERY_CTE + "SELECT * FROM delivery"

BUILD_EXPLORATION_DATASET_SQL = EXPLORATION_CTE + "SELECT * FROM exploration"

LATE_LABEL_SQL = """
SELECT order_id, order_purchase_timestamp,
       CAST(order_delivered_customer_date > order_estimated_delivery_date AS INTEGER) AS late
FROM shop_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
  AND order_estimated_delivery_date IS NOT NULL
"""

PURCHASE_TIME_FEATURES_SQL = """
SELECT order_id, month(order_purchase_timestamp)::INTEGER AS purchase_month,
       (isodow(order_purchase_timestamp) - 1)::INTEGER AS purchase_dayofweek,
       hour(order_purchase_timestamp)::INTEGER AS purchase_hour,
       """ + _days("order_purchase_timestamp", "order_estimated_delivery_date") + """ AS estimated_delivery_days
FROM shop_orders
"""

_ITEM_COLS = """order_id, n_items, n_distinct_products, n_sellers, price_total, freight_total, freight_ratio,
       product_weight_g_total, product_volume_cm3_total, product_photos_qty_avg,
       product_description_length_avg, shipping_limit_max"""

ORDER_ITEM_FEATURES_SQL = "WITH " + _LINES + "SELECT " + _ITEM_COLS + " FROM items"

ORDER_ITEM_FEATURES_EXTENDED_SQL = "WITH " + _LINES + "SELECT " + _ITEM_COLS + """,
       shipping_limit_min, n_unique_shipping_limits, n_product_categories FROM items"""

PRIMARY_SELLER_SQL = "WITH " + _LINES + """
SELECT DISTINCT l.order_id, fs.primary_seller_id
FROM lines l LEFT JOIN first_seller fs ON l.order_id = fs.order_id
"""

PRIMARY_PRODUCT_CATEGORY_SQL = "WITH " + _LINES + """
SELECT DISTINCT l.order_id, fc.primary_product_category
FROM lines l LEFT JOIN first_cat fc ON l.order_id = fc.order_id
"""

PAYMENT_FEATURES_SQL = """
SELECT order_id, coalesce(sum(payment_value), 0) AS payment_value_total,
       max(payment_installments) AS payment_installments_max
FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id
"""

DOMINANT_PAYMENT_TYPE_SQL = """
WITH ranked AS (
  SELECT order_id, payment_type, row_number() OVER (PARTITION BY order_id
         ORDER BY payment_type IS NULL, payment_value IS NULL, payment_value DESC, payment_sequential, payment_type) AS rn
  FROM order_payments WHERE order_id IS NOT NULL
)
SELECT order_id, payment_type FROM ranked WHERE rn = 1
"""

ZIP_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
FROM geolocation
WHERE geolocation_lat BETWEEN -33.75 AND 5.27 AND geolocation_lng BETWEEN -73.99 AND -34.79
GROUP BY geolocation_zip_code_prefix
"""

GEO_DISTANCE_SQL = "WITH " + _LINES + """,
g AS (
  SELECT o.order_id, c.customer_state, s.seller_state, cc.lat AS clat, cc.lng AS clng, sc.lat AS slat, sc.lng AS slng
  FROM shop_orders o
  LEFT JOIN first_seller fs ON o.order_id = fs.order_id
  LEFT JOIN order_customers c ON o.customer_id = c.customer_id
  LEFT JOIN sellers s ON fs.primary_seller_id = s.seller_id
  LEFT JOIN cent cc ON c.customer_zip_code_prefix = cc.zip_code_prefix
  LEFT JOIN cent sc ON s.seller_zip_code_prefix = sc.zip_code_prefix
)
SELECT order_id, customer_state, seller_state,
       CASE WHEN clat IS NULL OR slat IS NULL THEN NULL ELSE
         2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin(radians(slat - clat) / 2), 2)
           + cos(radians(clat)) * cos(radians(slat)) * pow(sin(radians(slng - clng) / 2), 2)))) END AS geo_distance_km,
       CASE WHEN customer_state IS NULL OR seller_state IS NULL THEN NULL
            WHEN customer_state = seller_state THEN 1.0 ELSE 0.0 END AS same_state
FROM g
"""

PRODUCT_CATEGORIES_SQL = """
SELECT p.product_id, p.product_category_name, coalesce(t.product_category_name_english, 'unknown') AS category
FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
"""
