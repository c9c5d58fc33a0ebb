"""Reference SQL (DuckDB dialect) for the UDF-form queries in ``shelfline.plans.user_functions``.

Each UDF form computes what a built-in query computes, so it shares that query's SQL.
"""

from shelfline.plans import catalog_sql

UDTF_PREFIX_ROWS_SQL = catalog_sql.CATALOG_PREFIX_FILTER_SQL
UDF_PRICE_ROUTES_SQL = catalog_sql.CATALOG_SPLIT_BY_PRICE_SQL
UDF_ABOVE_MEAN_SQL = catalog_sql.CATALOG_ABOVE_MEAN_SQL
UDAF_PRICE_SUM_SQL = catalog_sql.CATALOG_PRICE_SUM_SQL
UDF_TOTALS_PER_TYPE_SQL = catalog_sql.CATALOG_TOTAL_PER_TYPE_SQL
COMPOSITE_PRICE_COUNTS_SQL = catalog_sql.COUNT_PER_PRICE_SQL
