"""Independent DuckDB statements of the profiling and split jobs."""

from orderlens.plans.features_sql import DELIVERY_CTE, EXPLORATION_CTE
from orderlens.schemas import CATEGORICAL_FEATURES, EXPLORATION_CATEGORICAL, EXPLORATION_NUMERIC

_NUM = ", ".join(EXPLORATION_NUMERIC)
_CAT = ", ".join(EXPLORATION_CATEGORICAL)

_LONG = EXPLORATION_CTE + f"""
, long AS (
  SELECT feature, value, late FROM (UNPIVOT (SELECT late, {_NUM} FROM exploration)
    ON {_NUM} INTO NAME feature VALUE value)
  WHERE value IS NOT NULL
)
"""

CLASS_BALANCE_SQL = EXPLORATION_CTE + """
SELECT s.late, s.label, CAST(coalesce(c.n, 0) AS BIGINT) AS orders,
       CASE WHEN sum(coalesce(c.n, 0)) OVER () = 0 THEN NULL
            ELSE coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER () END AS share
FROM (VALUES (0, 'on-time'), (1, 'late')) s(late, label)
LEFT JOIN (SELECT late, count(*) AS n FROM exploration GROUP BY late) c ON s.late = c.late
"""

DATASET_SUMMARY_SQL = DELIVERY_CTE + """
SELECT CAST(count(*) AS BIGINT) AS rows, 27 AS columns, avg(late) AS late_rate,
       CASE WHEN avg(late) = 0 THEN NULL ELSE (1 - avg(late)) / avg(late) END AS on_time_to_late_ratio,
       CAST(min(order_purchase_timestamp) AS DATE) AS start_date,
       CAST(max(order_purchase_timestamp) AS DATE) AS end_date
FROM delivery
"""

MISSINGNESS_SQL = EXPLORATION_CTE + " SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS missing_fraction FROM exploration"
    for c in EXPLORATION_NUMERIC + EXPLORATION_CATEGORICAL
) + ") WHERE missing_fraction > 0"

_SPINE = "(VALUES " + ", ".join(f"('{c}')" for c in EXPLORATION_NUMERIC) + ") sp(feature)"

DESCRIBE_FEATURES_SQL = _LONG + f"""
SELECT sp.feature, CAST(coalesce(count(l.value), 0) AS BIGINT) AS count, avg(l.value) AS mean,
       stddev_samp(l.value) AS std, min(l.value) AS min,
       quantile_cont(l.value, 0.25) AS q25, quantile_cont(l.value, 0.5) AS q50,
       quantile_cont(l.value, 0.75) AS q75, max(l.value) AS max
FROM {_SPINE} LEFT JOIN long l ON sp.feature = l.feature
GROUP BY sp.feature
"""

CLIPPED_HISTOGRAMS_SQL = _LONG + """
, caps AS (SELECT feature, quantile_cont(value, 0.99) AS cap FROM long GROUP BY feature),
clipped AS (SELECT l.feature, least(l.value, c.cap) AS x FROM long l JOIN caps c ON l.feature = c.feature),
rng AS (
  SELECT feature, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo0,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi0
  FROM clipped GROUP BY feature
), spine AS (
  SELECT r.feature, b.bin, r.lo0 + (b.bin - 1) * ((r.hi0 - r.lo0) / 40.0) AS lo,
         CASE WHEN b.bin = 40 THEN r.hi0 ELSE r.lo0 + b.bin * ((r.hi0 - r.lo0) / 40.0) END AS hi
  FROM rng r CROSS JOIN (SELECT range::INTEGER AS bin FROM range(1, 41)) b
)
SELECT s.feature, s.bin, s.lo, s.hi,
       CAST(count(c.x) AS BIGINT) AS n
FROM spine s LEFT JOIN clipped c ON c.feature = s.feature AND c.x >= s.lo AND (c.x < s.hi OR (s.bin = 40 AND c.x <= s.hi))
GROUP BY s.feature, s.bin, s.lo, s.hi
"""

DECILE_TARGET_RATE_SQL = _LONG + """
, edges AS (
  SELECT feature, list_sort(list_distinct(quantile_cont(value, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e
  FROM long GROUP BY feature
), binned AS (
  SELECT l.feature, l.late, e.e,
         greatest(1, len(list_filter(e.e, lambda v: v < l.value))) AS bin
  FROM long l JOIN edges e ON l.feature = e.feature WHERE len(e.e) >= 2
)
SELECT feature, bin::INTEGER AS bin, e[bin] AS lo, e[bin + 1] AS hi, CAST(count(*) AS BIGINT) AS orders,
       avg(late) AS late_rate
FROM binned GROUP BY feature, bin, e
"""

TARGET_CORRELATION_SQL = _LONG + f"""
SELECT sp.feature,
       CASE WHEN regr_sxx(l.late, l.value) > 0 AND regr_syy(l.late, l.value) > 0
            THEN regr_sxy(l.late, l.value) / sqrt(regr_sxx(l.late, l.value) * regr_syy(l.late, l.value)) END AS corr_with_late
FROM {_SPINE} LEFT JOIN long l ON sp.feature = l.feature
GROUP BY sp.feature
"""

CORRELATION_MATRIX_SQL = EXPLORATION_CTE + f"""
, rows AS (SELECT row_number() OVER () AS rid, * FROM exploration),
long AS (
  SELECT rid, feature, value FROM (UNPIVOT (SELECT rid, {_NUM} FROM rows) ON {_NUM} INTO NAME feature VALUE value)
  WHERE value IS NOT NULL
), pairs AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b, a.value AS x, b.value AS y
  FROM long a JOIN long b ON a.rid = b.rid
)
SELECT fa.feature AS feature_a, fb.feature AS feature_b,
       CASE WHEN regr_sxx(p.y, p.x) > 0 AND regr_syy(p.y, p.x) > 0
            THEN regr_sxy(p.y, p.x) / sqrt(regr_sxx(p.y, p.x) * regr_syy(p.y, p.x)) END AS r
FROM {_SPINE.replace('sp(feature)', 'fa(feature)')} CROSS JOIN {_SPINE.replace('sp(feature)', 'fb(feature)')}
LEFT JOIN pairs p ON p.feature_a = fa.feature AND p.feature_b = fb.feature
GROUP BY fa.feature, fb.feature
"""

_LEVELS = EXPLORATION_CTE + f"""
, catsrc AS (SELECT late, {_CAT} FROM exploration),
lv AS (
  SELECT feature, coalesce(level, 'missing') AS category, late
  FROM catsrc UNPIVOT INCLUDE NULLS (level FOR feature IN ({_CAT}))
), lift AS (
  SELECT feature, category, CAST(count(*) AS BIGINT) AS orders, avg(late) AS late_rate,
         CASE WHEN (SELECT avg(late) FROM exploration) = 0 THEN NULL
              ELSE avg(late) / (SELECT avg(late) FROM exploration) END AS lift_vs_base
  FROM lv GROUP BY feature, category HAVING count(*) >= 100
)
"""

CATEGORICAL_LIFT_SQL = _LEVELS + "SELECT * FROM lift"

RISKIEST_LEVELS_SQL = _LEVELS + """
SELECT feature, position::INTEGER AS position, category, orders, late_rate, lift_vs_base FROM (
  SELECT *, row_number() OVER (PARTITION BY feature ORDER BY late_rate DESC, orders DESC, category) AS position
  FROM lift) WHERE position <= 8
"""

MONTHLY_LATE_RATE_SQL = DELIVERY_CTE + """
, per AS (
  SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, count(*) AS orders, avg(late) AS late_rate
  FROM delivery GROUP BY 1
), spine AS (
  SELECT CAST(unnest(generate_series(min(month)::TIMESTAMP, max(month)::TIMESTAMP, INTERVAL 1 MONTH)) AS DATE) AS month FROM per
)
SELECT s.month, CAST(coalesce(p.orders, 0) AS BIGINT) AS orders, p.late_rate
FROM spine s LEFT JOIN per p ON s.month = p.month
"""

MOST_FREQUENT_CUSTOMER_SQL = DELIVERY_CTE + """
SELECT customer_unique_id, CAST(count(*) AS BIGINT) AS orders FROM delivery
WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id HAVING count(*) >= 3
ORDER BY orders DESC, customer_unique_id LIMIT 1
"""

CUSTOMER_STATE_LATE_RATE_SQL = """
WITH l AS (
  SELECT o.order_id, CAST(o.order_delivered_customer_date > o.order_estimated_delivery_date AS INTEGER) AS late,
         coalesce(c.customer_state, 'missing') AS customer_state
  FROM shop_orders o LEFT JOIN order_customers c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND o.order_estimated_delivery_date IS NOT NULL
)
SELECT customer_state, CAST(count(*) AS BIGINT) AS orders, avg(late) AS late_rate,
       CASE WHEN (SELECT avg(late) FROM l) = 0 THEN NULL ELSE avg(late) / (SELECT avg(late) FROM l) END AS lift_vs_base
FROM l GROUP BY customer_state HAVING count(*) >= 100
"""

_POSITIONS = DELIVERY_CTE + """
, pos AS (
  SELECT *, row_number() OVER (ORDER BY order_purchase_timestamp, order_id) - 1 AS p, count(*) OVER () AS n
  FROM delivery
)
"""

TIME_SPLIT_SQL = _POSITIONS + """
SELECT order_id, order_purchase_timestamp,
       CASE WHEN p < floor(n::DOUBLE * (1 - 0.2)) THEN 'train' ELSE 'test' END AS split
FROM pos
"""

_THREE_WAY = _POSITIONS + """
, tw AS (
  SELECT *, CASE WHEN p < floor(floor(n::DOUBLE * (1 - 0.2))::DOUBLE * (1 - 0.2)) THEN 'train'
                 WHEN p < floor(n::DOUBLE * (1 - 0.2)) THEN 'validation' ELSE 'test' END AS split
  FROM pos
)
"""

THREE_WAY_SPLIT_SQL = _THREE_WAY + "SELECT order_id, order_purchase_timestamp, split FROM tw"

SPLIT_SUMMARY_SQL = _THREE_WAY + """
SELECT split, CAST(count(*) AS BIGINT) AS rows, avg(late) AS late_rate,
       min(order_purchase_timestamp) AS start, max(order_purchase_timestamp) AS "end"
FROM tw GROUP BY split
"""

_CAT3 = ", ".join(CATEGORICAL_FEATURES)
_TRAIN_LEVELS = _THREE_WAY + f"""
, trainsrc AS (SELECT late, {_CAT3} FROM tw WHERE split = 'train'),
tl AS (
  SELECT feature, level, late
  FROM trainsrc UNPIVOT INCLUDE NULLS (level FOR feature IN ({_CAT3}))
)
"""

ENCODED_WIDTH_SQL = _TRAIN_LEVELS + """
, counts AS (SELECT feature, level, count(*) AS n FROM tl WHERE level IS NOT NULL GROUP BY feature, level)
SELECT f.feature, CAST(coalesce(sum(CASE WHEN c.n >= 20 THEN 1 ELSE 0 END), 0)
       + CASE WHEN coalesce(sum(CASE WHEN c.n < 20 THEN 1 ELSE 0 END), 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS encoded_width
FROM (VALUES ('customer_state'), ('seller_state'), ('payment_type')) f(feature)
LEFT JOIN counts c ON f.feature = c.feature
GROUP BY f.feature
"""

CRAMERS_V_SQL = _TRAIN_LEVELS + """
, cells AS (SELECT feature, level, late, count(*) AS o FROM tl GROUP BY ALL),
rt AS (SELECT feature, level, sum(o) AS r FROM cells GROUP BY ALL),
ct AS (SELECT feature, late, sum(o) AS c FROM cells GROUP BY ALL),
terms AS (
  SELECT x.feature, x.o * x.o / (rt.r * ct.c) AS t
  FROM cells x JOIN rt ON x.feature = rt.feature AND x.level IS NOT DISTINCT FROM rt.level
  JOIN ct ON x.feature = ct.feature AND x.late = ct.late
), dims AS (
  SELECT feature, count(DISTINCT coalesce(level, '\\u0000null')) AS r, count(DISTINCT late) AS c FROM tl GROUP BY feature
)
SELECT d.feature,
       CASE WHEN d.r < 2 OR d.c < 2 THEN 0.0
            ELSE least(1.0, sqrt(greatest(0.0, (SELECT sum(t) FROM terms WHERE terms.feature = d.feature) - 1)
                                 / greatest(1, least(d.r - 1, d.c - 1)))) END AS cramers_v
FROM dims d
"""
