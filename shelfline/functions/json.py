"""Typed access to fields of schemaless JSON text.

A payload is parsed once into a VARIANT; a field counts as present only when its JSON type is the
one asked for, so ``"Price": "59.85"`` is not a number and ``"UserID": 12`` is not a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_VARIANT_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def parse_json(c: Column | str) -> Column:
    """JSON text to VARIANT; malformed text gives null instead of failing."""
    return F.try_parse_json(F.col(c) if isinstance(c, str) else c)


def _member(variant: Column, key: str) -> Column:
    return F.try_variant_get(variant, f"$.{key}", "variant")


def _json_type(variant: Column, key: str) -> Column:
    return F.schema_of_variant(_member(variant, key))


def json_string(variant: Column, key: str) -> Column:
    """The member's text when it is a JSON string (kept exactly), else null."""
    return F.when(_json_type(variant, key) == "STRING", F.try_variant_get(variant, f"$.{key}", "string"))


def json_number(variant: Column, key: str) -> Column:
    """The member as double when it is a JSON number, else null."""
    return F.when(_json_type(variant, key).rlike(NUMERIC_VARIANT_TYPES),
                  F.try_variant_get(variant, f"$.{key}", "double"))


def json_integer(variant: Column, key: str) -> Column:
    """The member as bigint when it is a JSON integer that fits, else null."""
    return F.when(_json_type(variant, key) == "BIGINT", F.try_variant_get(variant, f"$.{key}", "bigint"))
