"""Independent DuckDB statements of what the analytics and feature jobs return.

Each constant is one query over the raw tables registered as views under
their own names; the tests compare the Spark job with it.
"""

# Orders joined to persons, used by several statements below.
_PERSON_ORDERS = """
WITH po AS (
  SELECT o.*, c.customer_unique_id
  FROM shop_orders o LEFT JOIN order_customers c ON o.customer_id = c.customer_id
)
"""

ORDER_OVERVIEW_SQL = _PERSON_ORDERS + """
SELECT CAST(count(*) AS BIGINT) AS order_rows,
       min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase,
       CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_orders,
       CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS distinct_persons
FROM po
"""

_CATEGORY_LINES = """
WITH cat AS (
  SELECT p.product_id, coalesce(t.product_category_name_english, 'unknown') AS category
  FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
), lines AS (
  SELECT i.*, cat.category FROM order_items i JOIN cat ON i.product_id = cat.product_id
), rating AS (
  SELECT pr.category, avg(r.review_score) AS avg_rating
  FROM (SELECT DISTINCT order_id, category FROM lines WHERE order_id IS NOT NULL) pr
  JOIN order_reviews r ON pr.order_id = r.order_id
  GROUP BY pr.category
), stats AS (
  SELECT l.category,
         coalesce(sum(price), 0) AS gmv,
         CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
         CAST(count(order_item_id) AS BIGINT) AS items
  FROM lines l GROUP BY l.category
), cs AS (
  SELECT s.category, s.gmv, s.orders, s.items,
         CASE WHEN s.orders = 0 THEN NULL ELSE s.gmv / s.orders END AS aov,
         r.avg_rating,
         CASE WHEN sum(s.gmv) OVER () = 0 THEN NULL ELSE 100.0 * s.gmv / sum(s.gmv) OVER () END AS gmv_share_pct
  FROM stats s LEFT JOIN rating r ON s.category = r.category
)
"""

CATEGORY_RATING_SQL = _CATEGORY_LINES + "SELECT category, avg_rating FROM rating"

CATEGORY_STATS_SQL = _CATEGORY_LINES + "SELECT * FROM cs"

GMV_TOTALS_SQL = _CATEGORY_LINES + """
SELECT (SELECT sum(gmv) FROM cs) AS total_gmv,
       (SELECT sum(freight_value) FROM order_items) AS total_freight,
       (SELECT sum(gmv_share_pct) FROM (SELECT gmv_share_pct FROM cs ORDER BY gmv DESC, category LIMIT 3)) AS top3_share_pct
"""

CATEGORY_RANKS_SQL = _CATEGORY_LINES + """
, ranked AS (
  SELECT category, orders,
         CAST(floor(rank() OVER (ORDER BY orders DESC) + (count(*) OVER (PARTITION BY orders) - 1) / 2.0) AS INTEGER) AS rank_orders,
         gmv,
         CAST(floor(rank() OVER (ORDER BY gmv DESC) + (count(*) OVER (PARTITION BY gmv) - 1) / 2.0) AS INTEGER) AS rank_gmv,
         aov
  FROM cs
)
SELECT * FROM ranked ORDER BY gmv DESC, category LIMIT 12
"""

TOP_CATEGORIES_SQL = _CATEGORY_LINES + """
SELECT * FROM (
  SELECT 'gmv' AS by, CAST(row_number() OVER (ORDER BY gmv DESC, category) AS INTEGER) AS position,
         category, gmv, orders, aov FROM cs
  UNION ALL
  SELECT 'orders' AS by, CAST(row_number() OVER (ORDER BY orders DESC, category) AS INTEGER) AS position,
         category, gmv, orders, aov FROM cs
) WHERE position <= 10
"""

_PER_PERSON = _PERSON_ORDERS + """
, pp AS (
  SELECT customer_unique_id, count(DISTINCT order_id) AS n_orders
  FROM po WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
)
"""

REPEAT_PURCHASE_RATE_SQL = _PER_PERSON + """
SELECT CAST(count(*) AS BIGINT) AS persons,
       CAST(count(*) FILTER (WHERE n_orders > 1) AS BIGINT) AS repeat_persons,
       count(*) FILTER (WHERE n_orders > 1) / count(*) AS repeat_rate,
       avg(n_orders) AS mean_orders_per_person
FROM pp
"""

ORDERS_PER_CUSTOMER_SQL = _PER_PERSON + """
SELECT CAST(n_orders AS BIGINT) AS n_orders, CAST(count(*) AS BIGINT) AS customers
FROM pp GROUP BY n_orders ORDER BY n_orders LIMIT 6
"""

_GAPS = _PERSON_ORDERS + """
, lagged AS (
  SELECT order_id, customer_unique_id, order_purchase_timestamp AS ts,
         lag(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id
                                             ORDER BY order_purchase_timestamp, order_id) AS prev_ts
  FROM po WHERE customer_unique_id IS NOT NULL
), gaps AS (
  SELECT order_id, customer_unique_id,
         CAST(floor((epoch_us(ts) - epoch_us(prev_ts)) / 86400e6) AS BIGINT) AS gap_days
  FROM lagged WHERE prev_ts IS NOT NULL
)
"""

PURCHASE_GAPS_SQL = _GAPS + "SELECT * FROM gaps"

PURCHASE_GAP_STATS_SQL = _GAPS + """
SELECT CAST(count(gap_days) AS BIGINT) AS n, avg(gap_days) AS mean,
       quantile_cont(gap_days, 0.5) AS median, quantile_cont(gap_days, 0.25) AS q1,
       quantile_cont(gap_days, 0.75) AS q3, stddev_samp(gap_days) AS std,
       CASE WHEN avg(gap_days) = 0 THEN NULL ELSE stddev_samp(gap_days) / avg(gap_days) END AS cv,
       CASE WHEN count(gap_days) >= 3 THEN skewness(gap_days) END AS skew
FROM gaps
"""

PURCHASE_GAP_STATS_POSITIVE_SQL = _GAPS + """
SELECT CAST(count(gap_days) AS BIGINT) AS n, avg(gap_days) AS mean,
       quantile_cont(gap_days, 0.5) AS median, quantile_cont(gap_days, 0.25) AS q1,
       quantile_cont(gap_days, 0.75) AS q3, stddev_samp(gap_days) AS std,
       CASE WHEN avg(gap_days) = 0 THEN NULL ELSE stddev_samp(gap_days) / avg(gap_days) END AS cv,
       CASE WHEN count(gap_days) >= 3 THEN skewness(gap_days) END AS skew,
       (SELECT CAST(count(*) AS BIGINT) FROM gaps WHERE gap_days = 0) AS zero_gaps_excluded
FROM gaps WHERE gap_days > 0
"""

PURCHASE_GAP_HISTOGRAM_SQL = _GAPS + """
, used AS (
  SELECT 'all' AS variant, gap_days::DOUBLE AS x FROM gaps WHERE gap_days <= 365
  UNION ALL
  SELECT 'positive', gap_days::DOUBLE FROM gaps WHERE gap_days > 0 AND gap_days <= 365
), rng AS (
  SELECT variant,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo0,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi0
  FROM used GROUP BY variant
), spine AS (
  SELECT r.variant, r.lo0, r.hi0, b.bin,
         r.lo0 + (b.bin - 1) * ((r.hi0 - r.lo0) / 52.0) AS lo,
         CASE WHEN b.bin = 52 THEN r.hi0 ELSE r.lo0 + b.bin * ((r.hi0 - r.lo0) / 52.0) END AS hi
  FROM rng r CROSS JOIN (SELECT range::INTEGER AS bin FROM range(1, 53)) b
)
SELECT s.variant, s.bin, s.lo, s.hi,
       CAST((SELECT count(*) FROM used u WHERE u.variant = s.variant AND u.x >= s.lo
             AND (u.x < s.hi OR (s.bin = 52 AND u.x <= s.hi))) AS BIGINT) AS n
FROM spine s
"""

OPEN_ORDER_AGEING_SQL = """
WITH cutoff AS (SELECT max(order_purchase_timestamp) AS t FROM shop_orders),
open_rows AS (
  SELECT o.order_status,
         CAST(floor((epoch_us(a.t) - epoch_us(greatest(o.order_purchase_timestamp,
               coalesce(o.order_approved_at, o.order_purchase_timestamp),
               coalesce(o.order_delivered_carrier_date, o.order_purchase_timestamp)))) / 86400e6) AS BIGINT) AS idle_days,
         CASE WHEN a.t > o.order_estimated_delivery_date THEN 1 ELSE 0 END AS overdue
  FROM shop_orders o, cutoff a WHERE o.order_status <> 'delivered'
)
SELECT order_status, CAST(count(*) AS BIGINT) AS orders,
       CAST(round_even(quantile_cont(idle_days, 0.5), 0) AS BIGINT) AS median_days,
       max(idle_days) AS max_days, avg(overdue) AS pct_overdue
FROM open_rows GROUP BY order_status
"""

ORDER_STATUS_SHARE_SQL = """
SELECT order_status, CAST(count(*) AS BIGINT) AS orders,
       count(*) / sum(count(*)) OVER () AS share,
       sum(CASE WHEN order_status = 'delivered' THEN count(*) ELSE 0 END) OVER () / sum(count(*)) OVER () AS delivered_share
FROM shop_orders GROUP BY order_status
"""

REVIEW_SCORE_DISTRIBUTION_SQL = """
SELECT review_score, CAST(count(*) AS BIGINT) AS reviews,
       count(*) / sum(count(*)) OVER () AS share,
       (SELECT avg(review_score) FROM order_reviews) AS mean_score
FROM order_reviews WHERE review_score IS NOT NULL GROUP BY review_score
"""

LATE_REVIEW_IMPACT_SQL = """
WITH d AS (
  SELECT order_id, coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS late
  FROM shop_orders WHERE order_status = 'delivered'
)
SELECT CASE WHEN d.late THEN 'late' ELSE 'on-time' END AS "group",
       avg(r.review_score) AS mean_score,
       avg(CASE WHEN r.review_score = 1 THEN 1.0 ELSE 0.0 END) AS pct_1_star,
       CAST(count(*) AS BIGINT) AS orders,
       (SELECT avg(CASE WHEN late THEN 1.0 ELSE 0.0 END) FROM d) AS late_share
FROM d JOIN order_reviews r ON d.order_id = r.order_id
GROUP BY 1
"""

_DELAY_ROWS = """
WITH rows AS (
  SELECT r.review_score::DOUBLE AS score,
         (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400e6 AS days_to_deliver,
         (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date)) / 86400e6 AS days_late_vs_eta
  FROM shop_orders o JOIN order_reviews r ON o.order_id = r.order_id
  WHERE o.order_status = 'delivered'
), ok AS (
  SELECT * FROM rows WHERE score IS NOT NULL AND days_to_deliver IS NOT NULL AND days_late_vs_eta IS NOT NULL
)
"""

REVIEW_BY_ETA_BUCKET_SQL = _DELAY_ROWS + """
, b AS (
  SELECT CASE WHEN days_late_vs_eta <= -20 THEN 1 WHEN days_late_vs_eta <= -10 THEN 2
              WHEN days_late_vs_eta <= -5 THEN 3 WHEN days_late_vs_eta <= 0 THEN 4
              WHEN days_late_vs_eta <= 5 THEN 5 WHEN days_late_vs_eta <= 10 THEN 6
              WHEN days_late_vs_eta <= 20 THEN 7 ELSE 8 END AS bucket_index, score
  FROM ok
), spine AS (
  SELECT * FROM (VALUES (1, '<=-20'), (2, '-20..-10'), (3, '-10..-5'), (4, '-5..0'),
                        (5, '0..5'), (6, '5..10'), (7, '10..20'), (8, '>20')) v(bucket_index, bucket)
)
SELECT s.bucket_index::INTEGER AS bucket_index, s.bucket, avg(b.score) AS mean_score,
       CAST(count(b.score) AS BIGINT) AS reviews
FROM spine s LEFT JOIN b ON s.bucket_index = b.bucket_index
GROUP BY s.bucket_index, s.bucket
"""

REVIEW_DELAY_FITS_SQL = _DELAY_ROWS + """
SELECT 'days_to_deliver' AS predictor, CAST(regr_count(score, days_to_deliver) AS BIGINT) AS n_obs,
       regr_slope(score, days_to_deliver) AS slope, regr_intercept(score, days_to_deliver) AS intercept,
       regr_r2(score, days_to_deliver) AS r2
FROM ok
UNION ALL
SELECT 'days_late_vs_eta', CAST(regr_count(score, days_late_vs_eta) AS BIGINT),
       regr_slope(score, days_late_vs_eta), regr_intercept(score, days_late_vs_eta),
       regr_r2(score, days_late_vs_eta)
FROM ok
"""

SELLER_LATE_RATE_SQL = """
WITH l AS (
  SELECT order_id, CAST(order_delivered_customer_date > order_estimated_delivery_date AS INTEGER) AS late
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL
), fs AS (
  SELECT order_id, seller_id FROM (
    SELECT order_id, seller_id, row_number() OVER (PARTITION BY order_id
           ORDER BY order_item_id IS NULL, order_item_id, seller_id) AS rn
    FROM order_items WHERE order_id IS NOT NULL AND seller_id IS NOT NULL) WHERE rn = 1
), j AS (SELECT l.late, coalesce(fs.seller_id, 'missing') AS seller_id FROM l LEFT JOIN fs ON l.order_id = fs.order_id)
SELECT seller_id, CAST(count(*) AS BIGINT) AS orders, avg(late) AS late_rate,
       CASE WHEN (SELECT avg(late) FROM j) = 0 THEN NULL ELSE avg(late) / (SELECT avg(late) FROM j) END AS lift_vs_base
FROM j GROUP BY seller_id HAVING count(*) >= 30
"""

DELIVERY_TIME_BY_STATE_SQL = """
WITH r AS (
  SELECT coalesce(c.customer_state, 'missing') AS customer_state,
         (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400e6 AS days,
         CASE WHEN coalesce(o.order_delivered_customer_date > o.order_estimated_delivery_date, false) THEN 1.0 ELSE 0.0 END AS late
  FROM shop_orders o LEFT JOIN order_customers c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
)
SELECT customer_state, CAST(count(*) AS BIGINT) AS orders, avg(days) AS mean_days,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days, avg(late) AS late_share
FROM r GROUP BY customer_state
"""
