"""Equi-joins, lookup joins and co-groups.

Join output follows SQL: null keys never match and repeated keys multiply rows. Where one side is a
small dimension, its size is checked before it is broadcast; a dimension above the bound takes the
shuffle path, with AQE splitting skewed partitions.

Spark cannot broadcast the preserved side of an outer join. When the small dimension is the
preserved side (types LEFT JOIN products), the join is rebuilt as an inner broadcast join plus the
dimension rows whose key the fact table lacks. The fact table is then never shuffled, so a type
holding a third of all products costs nothing extra.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bounds on a side that may be broadcast to every task: rows, and bytes of its values.
BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# Width charged per non-string value when estimating a side's bytes.
FIXED_VALUE_BYTES = 16


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows whose values take at most ``max_bytes``.

    One job counts rows and sums the byte lengths of string values (other values are charged a
    fixed width); the count stops at ``max_rows + 1`` within each input split, so a small table
    costs one tiny job and a large one at most one pass.
    """
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    others = len(df.schema.fields) - len(strings)
    limited = df.limit(max_rows + 1)
    text_bytes = [F.coalesce(F.sum(F.octet_length(F.col(c))), F.lit(0)) for c in strings]
    row = limited.agg(F.count(F.lit(1)).alias("n"),
                      (sum(text_bytes, F.lit(0)) if text_bytes else F.lit(0)).alias("text_bytes")).collect()[0]
    total_bytes = row["text_bytes"] + row["n"] * others * FIXED_VALUE_BYTES
    return row["n"] <= max_rows and total_bytes <= max_bytes


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a side proven small, else the side unchanged."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def join_inner(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Matching pairs only."""
    return left.join(right, on, "inner")


def join_left(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Matching pairs, plus left rows without a match (right columns null)."""
    return left.join(right, on, "left")


def join_right(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Matching pairs, plus right rows without a match (left columns null)."""
    return left.join(right, on, "right")


def join_full(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Matching pairs, plus unmatched rows of both sides."""
    return left.join(right, on, "full")


def join_on_fields(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner") -> DataFrame:
    """Equi-join on keys with different names; both key columns are kept."""
    return left.join(right, left[left_key] == right[right_key], how)


def dimension_join(dim: DataFrame, fact: DataFrame, key: str, how: str,
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``dim <how> JOIN fact USING (key)`` with the dimension on the left.

    With a small dimension no fact row is shuffled: the dimension is broadcast for the matching
    pairs and for fact rows without a match, and dimension rows without a match come from an
    anti-join against the fact table's distinct keys, which are aggregated map-side first.
    """
    how = how.lower()
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"unsupported join kind {how!r}")
    if not is_small(dim, max_rows):
        return dim.join(fact, key, how)
    small = F.broadcast(dim)
    if how == "inner":
        return fact.join(small, key, "inner")
    if how == "right":
        return fact.join(small, key, "left")
    matched = fact.join(small, key, "left" if how == "full" else "inner")
    fact_keys = fact.select(key).filter(F.col(key).isNotNull()).distinct()
    unmatched_dim = dim.join(fact_keys, key, "left_anti")
    return matched.unionByName(unmatched_dim, allowMissingColumns=True)


def nested_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str,
                left_name: str = "left_row", right_name: str = "right_row") -> DataFrame:
    """Join and return each side as one struct column, null when that side is missing.

    Each side is wrapped in a struct before joining, so a missing side is a null struct while a
    stored null field inside a present side stays a null field.
    """
    lk, rk = "__left_key", "__right_key"
    l2 = left.select(F.col(left_key).alias(lk), F.struct(*left.columns).alias(left_name))
    r2 = right.select(F.col(right_key).alias(rk), F.struct(*right.columns).alias(right_name))
    return l2.join(r2, F.col(lk) == F.col(rk), how).select(left_name, right_name)


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Keys that occur more than once, with their row count; empty when the key is unique."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def assert_unique(df: DataFrame, key: str) -> None:
    """Raise when ``key`` repeats in ``df``."""
    repeated = check_unique(df, key).limit(5).collect()
    if repeated:
        keys = ", ".join(str(r[key]) for r in repeated)
        raise ValueError(f"{key} is not unique; repeated values include {keys}")


def lookup_join(fact: DataFrame, dim: DataFrame, key: str, require_unique: bool = False,
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Map-side inner join against a small lookup table; fact rows without a match are dropped.

    The lookup table's size is checked before it is broadcast; a larger one is joined by shuffle.
    With ``require_unique`` a repeated lookup key raises instead of multiplying rows.
    """
    if require_unique:
        assert_unique(dim, key)
    return fact.join(maybe_broadcast(dim, max_rows), key, "inner")


def cogroup(inputs: dict[str, DataFrame], key: str, value_columns: dict[str, list[str]]) -> DataFrame:
    """One row per key found in any input, with one bag (array of structs) per input.

    Bags are never null: an input without the key gives an empty array. A null key forms one group.
    Each input is aggregated on its own (with map-side partial aggregation) before the inputs are
    joined null-safely on the key. Arrays are sorted, so the result is deterministic.
    """
    grouped = []
    for name, df in inputs.items():
        cols = value_columns[name]
        value = F.struct(*cols) if len(cols) > 1 else F.col(cols[0])
        grouped.append(df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(name)))

    def _merge(a: DataFrame, b: DataFrame) -> DataFrame:
        joined = a.alias("a").join(b.alias("b"), F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}")), "full")
        rest_a = [c for c in a.columns if c != key]
        rest_b = [c for c in b.columns if c != key]
        return joined.select(F.coalesce(F.col(f"a.{key}"), F.col(f"b.{key}")).alias(key),
                             *[F.col(f"a.{c}") for c in rest_a], *[F.col(f"b.{c}") for c in rest_b])

    out = reduce(_merge, grouped)
    return out.select(key, *[F.coalesce(F.col(name), F.array()).alias(name) for name in inputs])


def join_kinds_from_full(full: DataFrame, left_present: Column, right_present: Column) -> DataFrame:
    """Expand one full outer join into the rows of all four join kinds, tagged by ``join_kind``.

    A matched pair belongs to inner, left, right and full; a left-only row to left and full; a
    right-only row to right and full. One join feeds all four outputs.
    """
    kinds = (F.when(left_present & right_present, F.array(*[F.lit(k) for k in ("inner", "left", "right", "full")]))
             .when(left_present, F.array(F.lit("left"), F.lit("full")))
             .otherwise(F.array(F.lit("right"), F.lit("full"))))
    return full.select(F.explode(kinds).alias("join_kind"), "*")
