"""Reference SQL (DuckDB dialect) for the trip and sales jobs.

Each constant states, over views named after the tables (``trips``,
``trip_zones``, ``shop_orders``), what the job of the same name returns.
"""

from __future__ import annotations

_MICROS = "(epoch_us(dropoff_at) - epoch_us(pickup_at))"

SCAN_PARQUET_TRIPS_SQL = "SELECT * FROM trips"

DEDUPE_TRIPS_SQL = "SELECT DISTINCT * FROM trips"

PREVIEW_ROWS_SQL = """
SELECT * FROM trips
ORDER BY pickup_at NULLS FIRST, vendor_id NULLS FIRST, dropoff_at NULLS FIRST, passenger_count NULLS FIRST,
  trip_distance NULLS FIRST, rate_code NULLS FIRST, store_fwd_flag NULLS FIRST, pickup_zone NULLS FIRST,
  dropoff_zone NULLS FIRST, payment_type NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST,
  mta_tax NULLS FIRST, tip_amount NULLS FIRST, tolls_amount NULLS FIRST, improvement_surcharge NULLS FIRST,
  total_amount NULLS FIRST, congestion_surcharge NULLS FIRST, airport_fee NULLS FIRST
LIMIT 20
"""

INVALID_TRIPS_QUARANTINE_SQL = f"""
WITH t AS (
  SELECT trips.*,
    pickup_zone NOT IN (SELECT zone_id FROM trip_zones) OR dropoff_zone NOT IN (SELECT zone_id FROM trip_zones) AS absent_zone
  FROM trips),
r AS (
  SELECT * EXCLUDE (absent_zone), unnest([
    CASE WHEN dropoff_at < pickup_at THEN 'DROPOFF_BEFORE_PICKUP' END,
    CASE WHEN abs({_MICROS}) > 86400000000 THEN 'LONGER_THAN_DAY' END,
    CASE WHEN pickup_at < TIMESTAMP '2024-01-01' OR pickup_at >= TIMESTAMP '2025-01-01' THEN 'OUT_OF_PERIOD' END,
    CASE WHEN trip_distance = 0 THEN 'ZERO_DISTANCE' END,
    CASE WHEN total_amount < 0 THEN 'NEGATIVE_AMOUNT' END,
    CASE WHEN abs(total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)
      + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0)
      + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0))) > 0.005 THEN 'TOTAL_MISMATCH' END,
    CASE WHEN pickup_zone IN (264, 265) OR dropoff_zone IN (264, 265) OR absent_zone THEN 'UNKNOWN_ZONE' END
  ]) AS rule FROM t)
SELECT * FROM r WHERE rule IS NOT NULL
"""

AUDIT_MONTHLY_TRIPS_SQL = f"""
WITH bad AS (SELECT DISTINCT * EXCLUDE (rule) FROM ({INVALID_TRIPS_QUARANTINE_SQL}) AS q),
m AS (
  SELECT date_trunc('month', t.pickup_at)::DATE AS month, md5(t::VARCHAR) IN (SELECT md5(bad::VARCHAR) FROM bad) AS failing FROM trips AS t)
SELECT month, count(*) AS rows, count(*) FILTER (failing) AS failing_rows, 4 * count(*) FILTER (failing) <= count(*) AS published
FROM m GROUP BY month
"""

TRIPS_WITH_ZONE_NAMES_SQL = """
SELECT t.*, p.borough AS pickup_borough, p.zone_name AS pickup_zone_name,
  d.borough AS dropoff_borough, d.zone_name AS dropoff_zone_name
FROM trips AS t
LEFT JOIN trip_zones AS p ON t.pickup_zone = p.zone_id
LEFT JOIN trip_zones AS d ON t.dropoff_zone = d.zone_id
"""

TRIPS_DAILY_BY_ZONE_SQL = """
SELECT CAST(t.pickup_at AS DATE) AS pickup_date, t.pickup_zone, z.borough, z.zone_name,
  count(*) AS trips, CAST(sum(t.passenger_count) AS BIGINT) AS passengers,
  sum(t.fare_amount) AS fare_total, sum(t.total_amount) AS amount_total
FROM trips AS t LEFT JOIN trip_zones AS z ON t.pickup_zone = z.zone_id
GROUP BY 1, 2, 3, 4
"""

TRIPS_HOURLY_PROFILE_SQL = """
SELECT CAST(isodow(pickup_at) AS INTEGER) AS weekday, CAST(hour(pickup_at) AS INTEGER) AS hour, count(*) AS trips,
  avg(minutes) FILTER (WHERE minutes BETWEEN 0 AND 1440) AS mean_minutes, avg(trip_distance) AS mean_distance
FROM (SELECT *, date_diff('microsecond', pickup_at, dropoff_at) / 60000000.0 AS minutes FROM trips) AS t GROUP BY 1, 2
"""

ZONE_FLOW_MATRIX_SQL = """
SELECT pickup_zone, dropoff_zone, count(*) AS trips, avg(total_amount) AS mean_total_amount
FROM trips GROUP BY 1, 2
"""

TIP_RATE_BY_PAYMENT_SQL = """
SELECT payment_type, CAST(date_trunc('month', pickup_at) AS DATE) AS month, count(*) AS trips,
  count(*) FILTER (WHERE tip_amount > 0) AS tipped,
  count(*) FILTER (WHERE tip_amount > 0) / count(*) AS tip_share,
  avg(CASE WHEN fare_amount > 0 THEN 100.0 * tip_amount / fare_amount END) AS mean_tip_pct
FROM trips GROUP BY 1, 2
"""

HEAVY_HITTER_PICKUP_ZONES_SQL = """
SELECT pickup_zone, count(*) AS est_trips FROM trips GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM trips)
"""

PROFILE_TRIPS_SQL = """
SELECT * FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count, "
    f"CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value, "
    f"CAST(avg({c}) AS DOUBLE) AS mean_value FROM trips"
    for c in (
        "vendor_id", "passenger_count", "trip_distance", "rate_code", "pickup_zone", "dropoff_zone",
        "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
        "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
    )
) + "\n)"

SCAN_TYPED_ORDERS_SQL = """
SELECT CAST(order_id AS BIGINT) AS order_id, CAST(customer_id AS BIGINT) AS customer_id, product,
  CAST(quantity AS INTEGER) AS quantity, CAST(price AS DOUBLE) AS price, order_date
FROM shop_orders
"""

DEDUPE_ORDERS_SQL = f"SELECT DISTINCT * FROM ({SCAN_TYPED_ORDERS_SQL}) AS s"

_ORDER_DAY = (
    "CASE WHEN regexp_matches(substr(order_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
    "THEN try_cast(substr(order_date, 1, 10) AS DATE) END"
)

ORDERS_DAILY_REVENUE_SQL = f"""
SELECT {_ORDER_DAY} AS day, count(*) AS rows, count(DISTINCT order_id) AS orders,
  CAST(sum(quantity) AS BIGINT) AS units, sum(quantity * price) AS revenue
FROM ({DEDUPE_ORDERS_SQL}) AS d
WHERE {_ORDER_DAY} IS NOT NULL
GROUP BY 1
"""

CUSTOMER_ORDER_TOTALS_SQL = f"""
SELECT customer_id, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
  sum(quantity * price) AS revenue, min({_ORDER_DAY}) AS first_day, max({_ORDER_DAY}) AS last_day
FROM ({DEDUPE_ORDERS_SQL}) AS d
WHERE customer_id IS NOT NULL
GROUP BY 1
"""





BOROUGH_FLOW_MATRIX_SQL = """
SELECT p.borough AS pickup_borough, d.borough AS dropoff_borough, count(*) AS trips,
  avg(t.total_amount) AS mean_amount, avg(t.trip_distance) AS mean_distance
FROM trips AS t
LEFT JOIN trip_zones AS p ON t.pickup_zone = p.zone_id
LEFT JOIN trip_zones AS d ON t.dropoff_zone = d.zone_id
GROUP BY 1, 2
"""

CLEAN_SALES_ORDERS_SQL = f"""
WITH d AS (SELECT order_id, customer_id, product, quantity, price, {_ORDER_DAY} AS order_day, count(*) OVER (PARTITION BY order_id) AS n
  FROM ({DEDUPE_ORDERS_SQL}) AS o)
SELECT * EXCLUDE (n), CASE
  WHEN order_id IS NULL OR customer_id IS NULL OR product IS NULL OR quantity IS NULL OR price IS NULL OR order_day IS NULL THEN 'INCOMPLETE'
  WHEN n > 1 THEN 'CONFLICT' END AS reason
FROM d
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT customer_id AS c, product AS p FROM shop_orders WHERE customer_id IS NOT NULL AND product IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM b GROUP BY p)
SELECT x.p AS product_a, y.p AS product_b, count(*) AS buyers_both, any_value(nx.n) AS buyers_a, any_value(ny.n) AS buyers_b,
  count(*)::DOUBLE * (SELECT count(DISTINCT c) FROM b) / any_value(nx.n) / any_value(ny.n) AS lift
FROM b AS x JOIN b AS y ON x.c = y.c AND x.p < y.p JOIN n AS nx ON nx.p = x.p JOIN n AS ny ON ny.p = y.p
GROUP BY x.p, y.p
"""
