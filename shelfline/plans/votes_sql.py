"""Reference SQL (DuckDB dialect) for the vote queries in ``shelfline.plans.votes``."""

_INT_RE = "'[+-]?[0-9]+'"


def _int(col: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), {_INT_RE}) THEN TRY_CAST(trim({col}) AS {sql_type}) END"


_TS = """CASE
  WHEN regexp_full_match(trim(creation_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC')
    THEN TRY_STRPTIME(trim(creation_date), '%Y-%m-%d %H:%M:%S UTC')
  WHEN regexp_full_match(trim(creation_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
    THEN TRY_STRPTIME(trim(creation_date), '%Y-%m-%dT%H:%M:%SZ')
END"""

CONFORMED = f"""
WITH conformed AS (
  SELECT id AS raw_id, {_int('id', 'BIGINT')} AS id, {_TS} AS creation_date,
         {_int('post_id', 'BIGINT')} AS post_id, {_int('vote_type_id', 'INTEGER')} AS vote_type_id
  FROM vote_exports
), distinct_conformed AS (
  SELECT id AS raw_id, {_int('id', 'BIGINT')} AS id, {_TS} AS creation_date,
         {_int('post_id', 'BIGINT')} AS post_id, {_int('vote_type_id', 'INTEGER')} AS vote_type_id
  FROM (SELECT DISTINCT id, creation_date, post_id, vote_type_id FROM vote_exports)
)"""

CONFORM_VOTE_RECORDS_SQL = CONFORMED + " SELECT * FROM conformed"

VOTES_PER_POST_SQL = CONFORMED + """
SELECT post_id, vote_type_id, count(*) AS votes FROM distinct_conformed GROUP BY post_id, vote_type_id
"""

VOTES_PER_DAY_AND_TYPE_SQL = CONFORMED + """
SELECT CAST(creation_date AS DATE) AS day, vote_type_id, count(*) AS votes FROM distinct_conformed GROUP BY 1, 2
"""
