"""Reference SQL (DuckDB dialect) for the landed-line queries in ``shelfline.plans.landing``.

``PRODUCT_LINES`` restates the line rules in SQL: trim characters up to U+0020, skip blank and
header lines, split on commas, and keep lines whose fields 1, 3 and 4 are signed decimal integers
fitting bigint, int and int.
"""

from shelfline.plans.catalog_sql import trimmed

HEADER = "ProductId, ProductName, ProductTypeId, Price"
INT_RE = "'[+-]?[0-9]+'"


def _is_int(expr: str, sql_type: str) -> str:
    return f"coalesce(regexp_full_match({expr}, {INT_RE}) AND TRY_CAST({expr} AS {sql_type}) IS NOT NULL, false)"


CLASSIFIED_LINES = f"""
split_lines AS (
  SELECT l.*, string_split(value, ',') AS parts FROM landing_lines l
), fielded AS (
  SELECT *, {trimmed('parts[1]')} AS f1, {trimmed('parts[2]')} AS f2,
            {trimmed('parts[3]')} AS f3, {trimmed('parts[4]')} AS f4
  FROM split_lines
), classified AS (
  SELECT *, CASE
    WHEN {trimmed('value')} = '' THEN 'blank'
    WHEN contains(value, '{HEADER}') THEN 'header'
    WHEN len(parts) < 4 THEN 'short'
    WHEN NOT {_is_int('f1', 'BIGINT')} THEN 'bad_id'
    WHEN NOT {_is_int('f3', 'INTEGER')} THEN 'bad_type'
    WHEN NOT {_is_int('f4', 'INTEGER')} THEN 'bad_price'
    ELSE 'valid' END AS status
  FROM fielded
)"""

PRODUCT_LINES = f"""
WITH {CLASSIFIED_LINES}, product_lines AS (
  SELECT line_id, snapshot_date, file_name, line_no, loaded_at,
         CAST(f1 AS BIGINT) AS product_id, f2 AS product_name, CAST(f3 AS INTEGER) AS product_type_id,
         CAST(f4 AS INTEGER) AS price
  FROM classified WHERE status = 'valid'
), types AS (
  SELECT product_type_id, {trimmed('product_type')} AS product_type FROM catalog_types
), merged AS (
  SELECT * FROM product_lines
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY snapshot_date DESC, file_name DESC, line_no DESC) = 1
), per_date AS (
  SELECT * FROM product_lines
  QUALIFY row_number() OVER (PARTITION BY product_id, snapshot_date ORDER BY file_name DESC, line_no DESC) = 1
)"""

SELECT_PRODUCTS_SQL = PRODUCT_LINES + """
SELECT product_id, upper(product_name) AS product_name, price, '20260401' AS inserted_date FROM product_lines
"""

WHERE_PRODUCTS_SQL = PRODUCT_LINES + """
SELECT product_id, upper(product_name) AS product_name, price, '20260401' AS inserted_date FROM product_lines
WHERE starts_with(lower(product_name), 'rice')
"""

JOIN_PRODUCTS_SQL = PRODUCT_LINES + """
SELECT l.product_id, l.product_name, l.price, t.product_type
FROM types t RIGHT JOIN product_lines l ON t.product_type_id = l.product_type_id
"""

COGROUP_JOIN_PRODUCTS_SQL = PRODUCT_LINES + """
SELECT 'inner' AS join_kind, l.product_id, l.product_name, l.price, t.product_type
FROM types t JOIN product_lines l ON t.product_type_id = l.product_type_id
UNION ALL
SELECT 'left', l.product_id, l.product_name, l.price, t.product_type
FROM types t LEFT JOIN product_lines l ON t.product_type_id = l.product_type_id
UNION ALL
SELECT 'right', l.product_id, l.product_name, l.price, t.product_type
FROM types t RIGHT JOIN product_lines l ON t.product_type_id = l.product_type_id
UNION ALL
SELECT 'full', l.product_id, l.product_name, l.price, t.product_type
FROM types t FULL JOIN product_lines l ON t.product_type_id = l.product_type_id
"""

GROUPED_TYPE_LISTING_SQL = PRODUCT_LINES + """
SELECT product_type_id, product_type, string_agg(line, chr(10) ORDER BY product_id, line) AS block
FROM (SELECT t.product_type_id, t.product_type, l.product_id,
             CAST(l.product_id AS VARCHAR) || ',' || l.product_name || ',' || CAST(l.price AS VARCHAR) || ',' || t.product_type AS line
      FROM types t JOIN product_lines l ON t.product_type_id = l.product_type_id)
GROUP BY product_type_id, product_type
"""

TOTAL_PRICE_PER_TYPE_SQL = PRODUCT_LINES + """
SELECT t.product_type_id, t.product_type,
       CAST(coalesce((SELECT sum(l.price) FROM product_lines l WHERE l.product_type_id = t.product_type_id), 0) AS DOUBLE) AS total_price
FROM types t
"""

PRODUCTS_ABOVE_MEAN_PRICE_SQL = PRODUCT_LINES + """
SELECT product_id, product_name, product_type_id, price FROM product_lines
WHERE price >= (SELECT avg(price) FROM product_lines)
"""

LOOKUP_TYPE_NAMES_SQL = PRODUCT_LINES + """
SELECT l.product_id, l.product_name, l.price, t.product_type
FROM product_lines l JOIN types t ON t.product_type_id = l.product_type_id
"""

SPLIT_BY_PRICE_SQL = f"""
WITH {CLASSIFIED_LINES}
SELECT parts[1] AS product_id, parts[2] AS product_name, parts[3] AS product_type_id, parts[4] AS price,
       CASE WHEN CAST(f4 AS DOUBLE) > 550 THEN 1 ELSE 2 END AS route
FROM classified
WHERE status NOT IN ('blank', 'header', 'short') AND regexp_full_match(f4, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
"""

UNION_SNAPSHOTS_SQL = PRODUCT_LINES + """
SELECT product_id, product_name, product_type_id, price, file_name AS source FROM product_lines
"""

UNION_ALL_CATALOG_SOURCES_SQL = PRODUCT_LINES + """
SELECT product_id, product_name, product_type_id, price, 'catalog' AS source FROM catalog_products
UNION ALL
SELECT product_id, product_name, product_type_id, price, file_name FROM product_lines
"""

VALIDATE_PRODUCT_LINES_SQL = f"WITH {CLASSIFIED_LINES} SELECT line_id, status FROM classified"

LINE_QUALITY_REPORT_SQL = f"""
WITH {CLASSIFIED_LINES} SELECT file_name, status, count(*) AS lines FROM classified GROUP BY file_name, status
"""

LOAD_PRODUCTS_LENIENT_SQL = f"""
WITH {CLASSIFIED_LINES}
SELECT line_id, file_name,
       CASE WHEN regexp_full_match(f1, {INT_RE}) THEN TRY_CAST(f1 AS BIGINT) END AS product_id,
       f2 AS product_name,
       CASE WHEN regexp_full_match(f3, {INT_RE}) THEN TRY_CAST(f3 AS INTEGER) END AS product_type_id,
       CASE WHEN regexp_full_match(f4, {INT_RE}) THEN TRY_CAST(f4 AS INTEGER) END AS price
FROM classified WHERE status NOT IN ('blank', 'header')
"""

MERGE_SNAPSHOTS_SQL = PRODUCT_LINES + """
SELECT product_id, product_name, product_type_id, price FROM merged
"""


def _upsert(lines_filter: str) -> str:
    return PRODUCT_LINES + f"""
, winners AS (
  SELECT * FROM product_lines WHERE {lines_filter}
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY snapshot_date DESC, file_name DESC, line_no DESC) = 1
)
SELECT product_id, product_name, product_type_id, price, snapshot_date AS source_date FROM winners
UNION ALL
SELECT *, CAST(NULL AS DATE) FROM (SELECT DISTINCT product_id, product_name, product_type_id, price FROM catalog_products) c
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.product_id = c.product_id)
"""


UPSERT_CATALOG_SQL = _upsert("true")
DAILY_CATALOG_REFRESH_SQL = _upsert("snapshot_date <= DATE '2026-02-15'")

SNAPSHOT_DIFF_SQL = PRODUCT_LINES + """
, o AS (SELECT * FROM per_date WHERE snapshot_date = DATE '2026-01-01'),
  n AS (SELECT * FROM per_date WHERE snapshot_date = DATE '2026-03-31')
SELECT coalesce(o.product_id, n.product_id) AS product_id,
       CASE WHEN o.product_id IS NULL THEN 'added' WHEN n.product_id IS NULL THEN 'removed'
            WHEN o.product_name IS DISTINCT FROM n.product_name OR o.product_type_id IS DISTINCT FROM n.product_type_id
                 OR o.price IS DISTINCT FROM n.price THEN 'changed' ELSE 'same' END AS status,
       o.price AS old_price, n.price AS new_price
FROM o FULL JOIN n ON o.product_id = n.product_id
"""

PRICE_CHANGE_HISTORY_SQL = PRODUCT_LINES + """
SELECT product_id, snapshot_date, prev AS old_price, price AS new_price
FROM (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY snapshot_date, file_name, line_no) AS prev FROM product_lines)
WHERE prev IS NOT NULL AND prev <> price
"""

CATALOG_VALIDITY_RANGES_SQL = PRODUCT_LINES + """
, marked AS (
  SELECT *, lag(product_name) OVER w AS p_name, lag(product_type_id) OVER w AS p_type, lag(price) OVER w AS p_price,
         lag(snapshot_date) OVER w AS p_date
  FROM per_date WINDOW w AS (PARTITION BY product_id ORDER BY snapshot_date)
), starts AS (
  SELECT * FROM marked
  WHERE p_date IS NULL OR p_name IS DISTINCT FROM product_name OR p_type IS DISTINCT FROM product_type_id
        OR p_price IS DISTINCT FROM price
)
SELECT product_id, product_name, product_type_id, price, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY product_id ORDER BY snapshot_date) AS valid_to
FROM starts
"""

PRICE_HISTORY_PER_PRODUCT_SQL = PRODUCT_LINES + """
SELECT product_id, list(struct_pack(snapshot_date := snapshot_date, price := price) ORDER BY snapshot_date) AS history
FROM per_date GROUP BY product_id
"""

MERGED_TOTAL_PER_TYPE_SQL = PRODUCT_LINES + """
SELECT t.product_type_id, t.product_type,
       CAST(coalesce((SELECT sum(m.price) FROM merged m WHERE m.product_type_id = t.product_type_id), 0) AS DOUBLE) AS total_price
FROM types t
"""

CURRENT_CATALOG_LISTING_SQL = PRODUCT_LINES + """
SELECT m.product_id, m.product_name, m.price, t.product_type
FROM types t RIGHT JOIN merged m ON t.product_type_id = m.product_type_id
"""

FILE_DELIVERY_REPORT_SQL = """
WITH f AS (SELECT *, min(loaded_at) OVER (PARTITION BY file_name) AS first_at FROM landing_lines)
SELECT file_name, min(snapshot_date) AS snapshot_date, count(DISTINCT loaded_at) AS deliveries,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(*) FILTER (WHERE loaded_at = first_at) AS lines,
       CAST(date_diff('day', min(snapshot_date), CAST(timezone('UTC', min(loaded_at)) AS DATE)) AS INTEGER) AS lag_days
FROM f GROUP BY file_name
"""

CATALOG_RECONCILIATION_SQL = PRODUCT_LINES + """
, c AS (SELECT product_id, count(*) AS catalog_rows FROM catalog_products GROUP BY product_id),
  same AS (SELECT DISTINCT p.product_id FROM catalog_products p JOIN merged m ON p.product_id = m.product_id
           AND p.product_name = m.product_name AND p.product_type_id = m.product_type_id AND p.price = m.price),
  ids AS (SELECT product_id FROM c UNION SELECT product_id FROM merged)
SELECT ids.product_id,
       CASE WHEN c.product_id IS NULL THEN 'files_only' WHEN m.product_id IS NULL THEN 'catalog_only'
            WHEN s.product_id IS NOT NULL THEN 'same' ELSE 'differs' END AS status,
       coalesce(c.catalog_rows, 0) AS catalog_rows, m.price AS file_price
FROM ids LEFT JOIN c ON ids.product_id = c.product_id LEFT JOIN merged m ON ids.product_id = m.product_id
     LEFT JOIN same s ON ids.product_id = s.product_id
"""

NEW_PRODUCTS_PER_DAY_SQL = PRODUCT_LINES + """
SELECT first_date AS snapshot_date, count(*) AS new_products
FROM (SELECT product_id, min(snapshot_date) AS first_date FROM product_lines GROUP BY product_id)
GROUP BY first_date
"""

TYPE_MIX_PER_SNAPSHOT_SQL = PRODUCT_LINES + """
SELECT snapshot_date, product_type_id, count(*) AS lines, CAST(sum(price) AS BIGINT) AS total_price
FROM product_lines GROUP BY snapshot_date, product_type_id
"""

REPAIR_QUARANTINED_LINES_SQL = f"""
WITH {CLASSIFIED_LINES}, ends AS (
  SELECT *, {trimmed('parts[len(parts) - 1]')} AS type_text, {trimmed('parts[len(parts)]')} AS price_text
  FROM classified WHERE status NOT IN ('valid', 'blank', 'header') AND len(parts) > 4
)
SELECT line_id, file_name, CAST(f1 AS BIGINT) AS product_id,
       {trimmed("array_to_string(parts[2:len(parts) - 2], ',')")} AS product_name,
       CAST(type_text AS INTEGER) AS product_type_id, CAST(price_text AS INTEGER) AS price
FROM ends
WHERE {_is_int('f1', 'BIGINT')} AND {_is_int('type_text', 'INTEGER')} AND {_is_int('price_text', 'INTEGER')}
"""

# One line per product and date, deliveries of one file told apart by line id.
LISTED = PRODUCT_LINES + """
, listed AS (
  SELECT product_id, snapshot_date, price FROM product_lines
  QUALIFY row_number() OVER (PARTITION BY product_id, snapshot_date ORDER BY file_name DESC, line_no DESC, line_id DESC) = 1
)"""

REDELIVERY_CHECK_SQL = """
WITH deliveries AS (
  SELECT file_name, loaded_at, lag(loaded_at) OVER (PARTITION BY file_name ORDER BY loaded_at) AS previous_loaded_at
  FROM (SELECT DISTINCT file_name, loaded_at FROM landing_lines)
), counted AS (
  SELECT file_name, loaded_at, value, count(*) AS n FROM landing_lines GROUP BY ALL
), sides AS (
  SELECT d.file_name, d.loaded_at, d.previous_loaded_at, c.value, c.n AS now, 0 AS before
  FROM deliveries d JOIN counted c USING (file_name, loaded_at) WHERE previous_loaded_at IS NOT NULL
  UNION ALL
  SELECT d.file_name, d.loaded_at, d.previous_loaded_at, c.value, 0, c.n
  FROM deliveries d JOIN counted c ON c.file_name = d.file_name AND c.loaded_at = d.previous_loaded_at
), compared AS (
  SELECT file_name, loaded_at, previous_loaded_at, value, sum(now) AS now, sum(before) AS before FROM sides GROUP BY ALL
)
SELECT file_name, loaded_at, previous_loaded_at, CAST(sum(least(now, before)) AS BIGINT) AS lines_kept,
       CAST(sum(greatest(now - before, 0)) AS BIGINT) AS lines_added, CAST(sum(greatest(before - now, 0)) AS BIGINT) AS lines_removed
FROM compared GROUP BY ALL
"""

# Written out state by state, so only for small tables.
RESTATED_CATALOG_VALUE_SQL = PRODUCT_LINES + """
, dates AS (SELECT DISTINCT snapshot_date AS state_date FROM landing_lines
), states AS (
  SELECT 'restated' AS state, state_date, l.* FROM dates JOIN product_lines l ON l.snapshot_date <= state_date
  UNION ALL
  SELECT 'published', state_date, l.* FROM dates JOIN product_lines l ON l.snapshot_date <= state_date
  WHERE epoch_us(loaded_at) < epoch_us(CAST(state_date + 2 AS TIMESTAMP))
), won AS (
  SELECT * FROM states
  QUALIFY row_number() OVER (PARTITION BY state, state_date, product_id ORDER BY snapshot_date DESC, file_name DESC, line_no DESC, line_id DESC) = 1
)
SELECT state_date, product_type_id,
       count(*) FILTER (state = 'published') AS published_products, CAST(coalesce(sum(price) FILTER (state = 'published'), 0) AS BIGINT) AS published_total,
       count(*) FILTER (state = 'restated') AS restated_products, CAST(coalesce(sum(price) FILTER (state = 'restated'), 0) AS BIGINT) AS restated_total
FROM won GROUP BY ALL
"""

# Written out state by state, so only for small tables.
CATALOG_STATE_HISTORY_SQL = PRODUCT_LINES + """
, dates AS (SELECT DISTINCT snapshot_date AS state_date FROM landing_lines
), won AS (
  SELECT state_date, l.* FROM dates JOIN product_lines l ON l.snapshot_date <= state_date
  QUALIFY row_number() OVER (PARTITION BY state_date, product_id ORDER BY snapshot_date DESC, file_name DESC, line_no DESC, line_id DESC) = 1
)
SELECT state_date, product_id, product_name, product_type_id, price, snapshot_date AS source_date FROM won
UNION ALL
SELECT DISTINCT state_date, product_id, product_name, product_type_id, price, CAST(NULL AS DATE) FROM dates, catalog_products p
WHERE NOT EXISTS (SELECT 1 FROM won w WHERE w.state_date = dates.state_date AND w.product_id = p.product_id)
"""
