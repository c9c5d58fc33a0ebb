"""Reference SQL (DuckDB dialect) for the price-record queries in ``shelfline.plans.price_records``."""

from shelfline.plans.landing_sql import LISTED, PRODUCT_LINES

PARSED_RECORDS = """
WITH parsed AS (
  SELECT record_id, received_at,
         CASE WHEN json_type(payload, '$.UserID') = 'VARCHAR' THEN payload ->> '$.UserID' END AS user_id,
         CASE WHEN json_type(payload, '$.Price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(payload, '$.Price') AS DOUBLE) END AS price,
         CASE WHEN json_type(payload, '$.ProductId') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(payload, '$.ProductId') AS BIGINT) END AS product_id,
         CASE WHEN json_type(payload, '$.EventTime') = 'VARCHAR'
                   AND regexp_full_match(payload ->> '$.EventTime', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN TRY_STRPTIME(payload ->> '$.EventTime', '%Y-%m-%dT%H:%M:%SZ') END AS event_time,
         CASE WHEN json_type(payload, '$.Channel') = 'VARCHAR' THEN payload ->> '$.Channel' END AS channel
  FROM price_records
), records AS (
  SELECT DISTINCT ON (record_id) * FROM parsed
)"""

DEDUPE_PRICE_RECORDS_SQL = "SELECT DISTINCT ON (record_id) record_id, received_at, payload FROM price_records"

EXTRACT_USER_PRICES_SQL = PARSED_RECORDS + """
SELECT user_id, price FROM parsed WHERE user_id IS NOT NULL AND price IS NOT NULL
"""

USER_PRICE_TOTALS_SQL = PARSED_RECORDS + """
SELECT user_id, count(*) AS n, sum(price) AS total_price, sum(price) / count(*) AS mean_price
FROM records WHERE user_id IS NOT NULL AND price IS NOT NULL GROUP BY user_id
"""

USER_PRICES_BY_TYPE_SQL = PARSED_RECORDS + """
, pairs AS (SELECT DISTINCT product_id, product_type_id FROM catalog_products
            WHERE product_id IS NOT NULL AND product_type_id IS NOT NULL),
  per_type AS (SELECT p.product_type_id, count(*) AS records, sum(r.price) AS total_paid
               FROM records r JOIN pairs p ON r.product_id = p.product_id
               WHERE r.price IS NOT NULL GROUP BY p.product_type_id)
SELECT per_type.product_type_id, (SELECT min(product_type) FROM catalog_types t
                                  WHERE t.product_type_id = per_type.product_type_id) AS product_type,
       records, total_paid
FROM per_type
"""

LATE_PRICE_RECORDS_SQL = PARSED_RECORDS + """
SELECT record_id, event_time, received_at,
       CAST(epoch_us(CAST(timezone('UTC', received_at) AS TIMESTAMP)) - epoch_us(event_time) AS DOUBLE) / 3600000000.0 AS lag_hours
FROM records
WHERE event_time IS NOT NULL
  AND epoch_us(CAST(timezone('UTC', received_at) AS TIMESTAMP)) - epoch_us(event_time) > 24 * 3600000000
"""

PRICE_RECORDS_DAILY_SQL = PARSED_RECORDS + """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS records, count(DISTINCT user_id) AS users,
       coalesce(sum(price), 0.0) AS total_price
FROM records GROUP BY 1
"""

COLLECT_USER_PRICES_SQL = PARSED_RECORDS + """
SELECT user_id, list(price ORDER BY price) AS prices
FROM records WHERE user_id IS NOT NULL AND price IS NOT NULL GROUP BY user_id
"""

JOIN_PRICES_TO_PRODUCTS_SQL = PARSED_RECORDS + """
SELECT r.record_id, c.product_id, c.product_name, c.price AS list_price, r.price AS paid_price
FROM parsed r JOIN catalog_products c ON r.product_id = c.product_id
"""

PAID_VS_LIST_PRICE_SQL = PRODUCT_LINES + "," + PARSED_RECORDS.replace("WITH", "", 1) + """
SELECT r.record_id, r.product_id, CAST(r.event_time AS DATE) AS event_date, r.price AS paid_price,
       d.price AS list_price, d.snapshot_date AS list_date
FROM records r ASOF LEFT JOIN per_date d ON r.product_id = d.product_id AND CAST(r.event_time AS DATE) >= d.snapshot_date
WHERE r.product_id IS NOT NULL AND r.price IS NOT NULL AND r.event_time IS NOT NULL
"""

HOURLY_CHANNEL_PRICES_SQL = PARSED_RECORDS + """
SELECT date_trunc('hour', event_time) AS hour, channel, count(*) AS records, coalesce(sum(price), 0.0) AS total_price
FROM records WHERE event_time IS NOT NULL GROUP BY ALL
"""

_SUBSETS = ["", "day", "product_type_id", "channel", "day,product_type_id", "day,channel", "product_type_id,channel", "day,product_type_id,channel"]

PAID_PRICE_SUBTOTALS_SQL = PARSED_RECORDS + """
, typed AS (SELECT product_id, min(product_type_id) AS product_type_id FROM catalog_products GROUP BY product_id
), paid AS (
  SELECT CAST(event_time AS DATE) AS day, t.product_type_id, channel, user_id, price FROM records r LEFT JOIN typed t USING (product_id) WHERE price IS NOT NULL
)
""" + "UNION ALL".join(f"""
SELECT '{by}' AS grouped_by, {', '.join(c if c in by.split(',') else f'NULL AS {c}' for c in ('day', 'product_type_id', 'channel'))},
       count(*) AS records, count(DISTINCT user_id) AS users, sum(price) AS total_price
FROM paid {'GROUP BY ' + by if by else 'HAVING count(*) > 0'}
""" for by in _SUBSETS)

PRICE_CHANGE_RESPONSE_SQL = LISTED + """
, changes AS (
  SELECT product_id, snapshot_date AS change_date, lag(price) OVER (PARTITION BY product_id ORDER BY snapshot_date) AS old_price, price AS new_price FROM listed
  QUALIFY old_price <> new_price
), """ + PARSED_RECORDS.strip().removeprefix("WITH") + """
, dated AS (SELECT product_id, CAST(event_time AS DATE) AS day FROM records WHERE product_id IS NOT NULL AND event_time IS NOT NULL)
SELECT c.product_id, change_date, old_price, new_price,
       count(*) FILTER (day BETWEEN change_date - 28 AND change_date - 1) AS records_before, count(*) FILTER (day BETWEEN change_date AND change_date + 27) AS records_after
FROM changes c LEFT JOIN dated d ON d.product_id = c.product_id GROUP BY ALL
"""
