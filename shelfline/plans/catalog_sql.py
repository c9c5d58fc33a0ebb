"""Reference SQL (DuckDB dialect) for the catalogue queries, over tables registered by name.

Each constant states what the query of the same name in ``shelfline.plans.catalog`` returns; the
tests run both and compare the results as bags.
"""

# Trimming of characters up to U+0020 at both ends, as a regular expression.
TRIM_PATTERN = r"'^[\x00-\x20]+|[\x00-\x20]+$'"


def trimmed(expr: str) -> str:
    return f"regexp_replace({expr}, {TRIM_PATTERN}, '', 'g')"


CATALOG_TOTAL_PER_TYPE_SQL = """
SELECT t.product_type_id, t.product_type,
       CAST(coalesce((SELECT sum(p.price) FROM catalog_products p
                      WHERE p.product_type_id = t.product_type_id), 0) AS DOUBLE) AS total_price
FROM catalog_types t
"""

CATALOG_MEAN_PRICE_SQL = "SELECT count(price) AS n, CAST(avg(price) AS DOUBLE) AS mean_price FROM catalog_products"

CATALOG_PRICE_SUM_SQL = "SELECT CAST(coalesce(sum(price), 0) AS BIGINT) AS total FROM catalog_products"

COUNT_PER_PRICE_SQL = "SELECT price, count(*) AS n FROM catalog_products GROUP BY price"

CATALOG_ABOVE_MEAN_SQL = """
SELECT * FROM catalog_products WHERE price >= (SELECT avg(price) FROM catalog_products)
"""

CATALOG_PREFIX_FILTER_SQL = f"""
SELECT * FROM catalog_products WHERE starts_with(lower({trimmed('product_name')}), 'rice')
"""

CATALOG_SPLIT_BY_PRICE_SQL = """
SELECT *, CASE WHEN price > 550 THEN 1 ELSE 2 END AS route FROM catalog_products
"""

STAMP_CATALOG_ROWS_SQL = """
SELECT product_id, upper(product_name) AS product_name, price, '20260401' AS inserted_date FROM catalog_products
"""

LABEL_PRICE_ROUTES_SQL = """
WITH labels(route, route_label) AS (VALUES (1, 'above 550'), (2, '550 or less')),
routed AS (SELECT product_id, price, CASE WHEN price > 550 THEN 1 ELSE 2 END AS route FROM catalog_products)
SELECT r.product_id, r.price, r.route, l.route_label FROM routed r JOIN labels l USING (route)
"""

RENDER_CATALOG_LINES_SQL = """
SELECT coalesce(CAST(product_id AS VARCHAR), 'null') || ',' || coalesce(product_name, 'null') || ','
       || coalesce(CAST(product_type_id AS VARCHAR), 'null') || ',' || coalesce(CAST(price AS VARCHAR), 'null') AS line
FROM catalog_products
"""

PRICE_TO_TEXT_SQL = "SELECT product_id, CAST(price AS VARCHAR) AS price_text FROM catalog_products"


def _types_join(kind: str) -> str:
    return f"""
SELECT p.product_id, p.product_name, p.price,
       coalesce(t.product_type_id, p.product_type_id) AS product_type_id, t.product_type
FROM catalog_types t {kind} JOIN catalog_products p ON t.product_type_id = p.product_type_id
"""


TYPES_INNER_JOIN_PRODUCTS_SQL = _types_join("INNER")
TYPES_LEFT_JOIN_PRODUCTS_SQL = _types_join("LEFT")
TYPES_RIGHT_JOIN_PRODUCTS_SQL = _types_join("RIGHT")
TYPES_FULL_JOIN_PRODUCTS_SQL = _types_join("FULL")

JOIN_NESTED_SIDES_SQL = """
SELECT CASE WHEN t.seen THEN struct_pack(product_type_id := t.product_type_id, product_type := t.product_type) END AS type_row,
       CASE WHEN p.seen THEN struct_pack(product_id := p.product_id, product_name := p.product_name,
                                         product_type_id := p.product_type_id, price := p.price) END AS product_row
FROM (SELECT *, true AS seen FROM catalog_types) t
FULL JOIN (SELECT *, true AS seen FROM catalog_products) p ON t.product_type_id = p.product_type_id
"""

COGROUP_TYPE_BAGS_SQL = """
WITH k AS (SELECT product_type_id FROM catalog_types UNION SELECT product_type_id FROM catalog_products),
tn AS (SELECT product_type_id, list(product_type ORDER BY product_type) AS type_names FROM catalog_types GROUP BY 1),
pb AS (SELECT product_type_id,
              list(struct_pack(product_id := product_id, product_name := product_name, price := price)
                   ORDER BY product_id NULLS FIRST, product_name NULLS FIRST, price NULLS FIRST) AS products
       FROM catalog_products GROUP BY 1)
SELECT k.product_type_id, coalesce(tn.type_names, []) AS type_names, coalesce(pb.products, []) AS products
FROM k LEFT JOIN tn ON k.product_type_id IS NOT DISTINCT FROM tn.product_type_id
       LEFT JOIN pb ON k.product_type_id IS NOT DISTINCT FROM pb.product_type_id
"""

COLLECT_PRODUCTS_PER_TYPE_SQL = """
SELECT product_type_id, list(product_id ORDER BY product_id) AS product_ids, count(*) AS n
FROM catalog_products GROUP BY product_type_id
"""

ORPHAN_PRODUCTS_SQL = """
SELECT * FROM catalog_products p
WHERE p.product_type_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM catalog_types t WHERE t.product_type_id = p.product_type_id)
"""

EMPTY_TYPES_SQL = """
SELECT * FROM catalog_types t
WHERE NOT EXISTS (SELECT 1 FROM catalog_products p WHERE p.product_type_id = t.product_type_id)
"""

CHECK_TYPE_IDS_UNIQUE_SQL = """
SELECT product_type_id, count(*) AS "rows", list_sort(list(DISTINCT product_type)) AS labels
FROM catalog_types GROUP BY product_type_id HAVING count(*) > 1
"""

DUPLICATE_PRODUCT_REPORT_SQL = """
SELECT product_id, count(*) AS "rows",
       (SELECT count(*) FROM (SELECT DISTINCT * FROM catalog_products d WHERE d.product_id = p.product_id)) AS distinct_rows
FROM catalog_products p GROUP BY product_id HAVING count(*) > 1
"""

ABOVE_TYPE_MEAN_PRODUCTS_SQL = """
SELECT p.*, m.type_mean
FROM catalog_products p
JOIN (SELECT product_type_id, CAST(avg(price) AS DOUBLE) AS type_mean FROM catalog_products
      WHERE product_type_id IS NOT NULL GROUP BY 1) m ON p.product_type_id = m.product_type_id
WHERE p.price >= m.type_mean
"""

KEY_BY_TYPE_SQL = """
SELECT CAST(product_type_id AS INTEGER) AS key,
       struct_pack(product_id := product_id, product_name := product_name, product_type_id := product_type_id,
                   price := price) AS value
FROM catalog_products
"""

FLAT_MAP_PRICES_SQL = "SELECT product_id, price FROM catalog_products"

EXPORT_CATALOG_BY_TYPE_SQL = "SELECT * FROM catalog_products"
