"""Independent DuckDB statements of the jobs that run the marketplace: audit, drift, routes, sellers and buyers."""

from orderlens.plans.features_sql import DELIVERY_CTE, EXPLORATION_CTE, _days, _LINES
from orderlens.plans.profiling_sql import _POSITIONS
from orderlens.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

_NUMBERS = ", ".join(("late", *NUMERIC_FEATURES))
_LEVELS = ", ".join(CATEGORICAL_FEATURES)

FEATURE_DRIFT_SQL = _POSITIONS + f"""
, parts AS (
  SELECT p >= floor(n::DOUBLE * (1 - 0.2)) AS test, * REPLACE (late::DOUBLE AS late) FROM pos
), numbers AS (
  SELECT feature, value, test FROM (SELECT test, {_NUMBERS} FROM parts)
  UNPIVOT INCLUDE NULLS (value FOR feature IN ({_NUMBERS}))
), levels AS (
  SELECT feature, value, test FROM (SELECT test, {_LEVELS} FROM parts)
  UNPIVOT INCLUDE NULLS (value FOR feature IN ({_LEVELS}))
), missing AS (
  SELECT feature, avg((value IS NULL)::INT) FILTER (NOT test) AS missing_train, avg((value IS NULL)::INT) FILTER (test) AS missing_test
  FROM (SELECT feature, test, value::VARCHAR AS value FROM numbers UNION ALL SELECT feature, test, value FROM levels) GROUP BY feature
), steps AS (
  SELECT feature, value, count(*) FILTER (NOT test) AS a, count(*) FILTER (test) AS b FROM numbers WHERE value IS NOT NULL GROUP BY ALL
), gaps AS (
  SELECT feature, abs(sum(a) OVER upto / nullif(sum(a) OVER whole, 0) - sum(b) OVER upto / nullif(sum(b) OVER whole, 0)) AS gap FROM steps
  WINDOW upto AS (PARTITION BY feature ORDER BY value), whole AS (PARTITION BY feature)
), shares AS (
  SELECT feature, abs(a / nullif(sum(a) OVER whole, 0) - b / nullif(sum(b) OVER whole, 0)) AS gap
  FROM (SELECT feature, value, count(*) FILTER (NOT test) AS a, count(*) FILTER (test) AS b FROM levels WHERE value IS NOT NULL GROUP BY ALL)
  WINDOW whole AS (PARTITION BY feature)
), drift AS (
  SELECT feature, max(gap) AS drift FROM gaps GROUP BY feature UNION ALL SELECT feature, sum(gap) / 2 FROM shares GROUP BY feature
)
SELECT feature, missing_train, missing_test, drift FROM missing LEFT JOIN drift USING (feature)
"""

PROMISE_PADDING_BY_ROUTE_SQL = "WITH " + _LINES + f""",
r AS (
  SELECT coalesce(s.seller_state, 'missing') AS seller_state, coalesce(c.customer_state, 'missing') AS customer_state,
         {_days('order_purchase_timestamp', 'order_estimated_delivery_date')} AS promised,
         {_days('order_purchase_timestamp', 'order_delivered_customer_date')} AS actual,
         {_days('order_estimated_delivery_date', 'order_delivered_customer_date')} AS delay
  FROM shop_orders o LEFT JOIN first_seller f ON o.order_id = f.order_id LEFT JOIN sellers s ON f.primary_seller_id = s.seller_id
  LEFT JOIN order_customers c ON o.customer_id = c.customer_id
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
)
SELECT seller_state, customer_state, count(*) AS orders, avg((delay > 0)::INT) AS late_rate, median(promised) AS promised_days,
       median(actual) AS actual_days, quantile_disc(delay, 0.95) AS padding_days
FROM r GROUP BY seller_state, customer_state HAVING count(*) >= 100
"""


def _unmatched(check: str, table: str, column: str, other: str, key: str, also: str = "TRUE") -> str:
    return (f"SELECT '{check}' AS \"check\", count(*) AS rows, count(*) FILTER ({also} AND NOT EXISTS (SELECT 1 FROM {other} k "
            f"WHERE k.{key} = t.{column})) AS failed FROM {table} t")


def _failing(check: str, table: str, condition: str) -> str:
    return f"SELECT '{check}' AS \"check\", count(*) AS rows, count(*) FILTER ({condition}) AS failed FROM {table}"


AUDIT_RAW_TABLES_SQL = " UNION ALL ".join([
    _unmatched("order_without_customer", "shop_orders", "customer_id", "order_customers", "customer_id"),
    _unmatched("order_without_lines", "shop_orders", "order_id", "order_items", "order_id"),
    _unmatched("order_without_payment", "shop_orders", "order_id", "order_payments", "order_id"),
    _unmatched("line_without_order", "order_items", "order_id", "shop_orders", "order_id"),
    _unmatched("payment_without_order", "order_payments", "order_id", "shop_orders", "order_id"),
    _unmatched("review_without_order", "order_reviews", "order_id", "shop_orders", "order_id"),
    _unmatched("line_without_product", "order_items", "product_id", "products", "product_id"),
    _unmatched("line_without_seller", "order_items", "seller_id", "sellers", "seller_id"),
    _failing("delivered_without_date", "shop_orders", "order_status = 'delivered' AND order_delivered_customer_date IS NULL"),
    _failing("carrier_before_approval", "shop_orders", "order_delivered_carrier_date < order_approved_at"),
    _failing("point_outside_box", "geolocation", "NOT coalesce(geolocation_lat BETWEEN -33.75 AND 5.27 "
                                                 "AND geolocation_lng BETWEEN -73.99 AND -34.79, FALSE)"),
    _unmatched("category_without_translation", "products", "product_category_name", "category_translation", "product_category_name",
               "product_category_name IS NOT NULL"),
])

COHORT_RETENTION_SQL = """
WITH b AS (
  SELECT DISTINCT c.customer_unique_id AS person, date_trunc('month', o.order_purchase_timestamp)::DATE AS month
  FROM shop_orders o JOIN order_customers c ON o.customer_id = c.customer_id WHERE c.customer_unique_id IS NOT NULL
), f AS (SELECT person, min(month) AS cohort_month FROM b GROUP BY person),
spine AS (
  SELECT c.cohort_month, unnest(range(0, date_diff('month', c.cohort_month, (SELECT max(month) FROM b)) + 1)) AS months_since
  FROM (SELECT DISTINCT cohort_month FROM f) c
)
SELECT s.cohort_month, s.months_since::INTEGER AS months_since,
       (SELECT count(*) FROM f WHERE f.cohort_month = s.cohort_month) AS persons,
       (SELECT count(*) FROM f JOIN b USING (person) WHERE f.cohort_month = s.cohort_month
        AND date_diff('month', f.cohort_month, b.month) = s.months_since) AS buyers,
       (SELECT count(DISTINCT person) FROM f JOIN b USING (person) WHERE f.cohort_month = s.cohort_month
        AND date_diff('month', f.cohort_month, b.month) BETWEEN 1 AND s.months_since)
       / (SELECT count(*) FROM f WHERE f.cohort_month = s.cohort_month) AS returned_share
FROM spine s
"""

LATE_RATE_SUBTOTALS_SQL = EXPLORATION_CTE + """
, e AS (
  SELECT coalesce(customer_state, 'missing') AS customer_state, coalesce(primary_product_category, 'missing') AS primary_product_category,
         date_trunc('month', order_purchase_timestamp)::DATE AS month, late FROM exploration
)
SELECT customer_state, primary_product_category, month, count(*) AS orders, count(*) FILTER (late = 1) AS late_orders, avg(late) AS late_rate,
       avg(late) / nullif((SELECT avg(late) FROM e), 0) AS lift_vs_base
FROM e GROUP BY CUBE (customer_state, primary_product_category, month)
"""

SELLER_TRACK_RECORD_SQL = "WITH " + _LINES + """,
o AS (
  SELECT so.*, f.primary_seller_id AS s,
         CASE WHEN order_status = 'delivered' AND order_estimated_delivery_date IS NOT NULL
              THEN (order_delivered_customer_date > order_estimated_delivery_date)::INTEGER END AS late
  FROM shop_orders so LEFT JOIN first_seller f ON so.order_id = f.order_id
), recent AS (
  SELECT a.order_id, count(b.order_id) AS n FROM o a LEFT JOIN o b ON a.s = b.s AND b.order_purchase_timestamp < a.order_purchase_timestamp
         AND b.order_purchase_timestamp >= a.order_purchase_timestamp - INTERVAL 720 HOURS GROUP BY a.order_id
), known AS (
  SELECT a.order_id, count(b.late) AS n, avg(b.late) AS rate,
         arg_max(b.late, {'at': b.order_delivered_customer_date, 'id': b.order_id}) FILTER (b.late IS NOT NULL) AS last
  FROM o a LEFT JOIN o b ON a.s = b.s AND b.late IS NOT NULL AND b.order_purchase_timestamp < a.order_purchase_timestamp
       AND b.order_delivered_customer_date < a.order_purchase_timestamp GROUP BY a.order_id
)
SELECT o.order_id, o.s AS primary_seller_id, CASE WHEN o.s IS NOT NULL THEN r.n END AS orders_30d,
       CASE WHEN o.s IS NOT NULL THEN k.n END AS known_deliveries, k.rate AS known_late_rate, k.last AS last_delivery_late
FROM o JOIN recent r ON o.order_id = r.order_id JOIN known k ON o.order_id = k.order_id
"""

LATE_DELIVERY_CAUSES_SQL = "WITH " + _LINES + f""",
o AS (
  SELECT f.primary_seller_id, order_delivered_customer_date > order_estimated_delivery_date AS late,
         order_delivered_carrier_date > i.shipping_limit_max AS missed, {_days('order_delivered_carrier_date', 'order_delivered_customer_date')} AS transit
  FROM shop_orders so LEFT JOIN first_seller f ON so.order_id = f.order_id LEFT JOIN items i ON so.order_id = i.order_id
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
)
SELECT primary_seller_id, count(*) AS orders, count(*) FILTER (late) AS late_orders, count(*) FILTER (late AND missed) AS late_by_seller,
       count(*) FILTER (late AND NOT missed) AS late_by_carrier, count(*) FILTER (late AND missed IS NULL) AS late_unknown,
       avg(missed::INTEGER) AS missed_handover_share, median(transit) AS median_transit_days
FROM o GROUP BY primary_seller_id
"""

PAYMENT_MIX_BY_MONTH_SQL = """
WITH p AS (
  SELECT date_trunc('month', o.order_purchase_timestamp)::DATE AS month, p.*
  FROM order_payments p JOIN shop_orders o ON p.order_id = o.order_id
)
SELECT month, payment_type, payment_installments, count(*) AS payments, coalesce(sum(payment_value), 0) AS payment_value,
       sum(count(*)) OVER (PARTITION BY month, payment_type) / sum(count(*)) OVER (PARTITION BY month) AS type_share,
       count(*) / sum(count(*)) OVER (PARTITION BY month, payment_type) AS installment_share
FROM p GROUP BY month, payment_type, payment_installments
"""

DESCRIBE_MODELLING_TABLE_SQL = DELIVERY_CTE + f"""
, numbers AS (
  SELECT "column", value FROM (SELECT * REPLACE (late::DOUBLE AS late) FROM delivery)
  UNPIVOT INCLUDE NULLS (value FOR "column" IN ({_NUMBERS}))
), t AS (SELECT epoch_us(order_purchase_timestamp) / 1e6 AS s FROM delivery)
SELECT "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, quantile_cont(value, 0.25) AS q25,
       quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS max,
       NULL::TIMESTAMP AS mean_time, NULL::TIMESTAMP AS min_time, NULL::TIMESTAMP AS q25_time, NULL::TIMESTAMP AS q50_time,
       NULL::TIMESTAMP AS q75_time, NULL::TIMESTAMP AS max_time
FROM numbers GROUP BY "column"
UNION ALL
SELECT 'order_purchase_timestamp', count(s), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       make_timestamp(floor(avg(s))::BIGINT * 1000000), make_timestamp(floor(min(s))::BIGINT * 1000000),
       make_timestamp(floor(quantile_cont(s, 0.25))::BIGINT * 1000000), make_timestamp(floor(quantile_cont(s, 0.5))::BIGINT * 1000000),
       make_timestamp(floor(quantile_cont(s, 0.75))::BIGINT * 1000000), make_timestamp(floor(max(s))::BIGINT * 1000000)
FROM t
"""
