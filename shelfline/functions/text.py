"""Text column expressions: trimming, strict integer parsing, prefixes and line rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a "trim" removes from both ends of a field.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# An optionally signed run of ASCII decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# An optionally signed decimal number: digits with at most one point between, before or after them.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Remove characters up to U+0020 (spaces, tabs, line breaks, controls) from both ends."""
    return F.btrim(col_(c), F.lit(CONTROL_AND_SPACE))


def is_blank(c: Column | str) -> Column:
    """True when nothing but characters up to U+0020 remains."""
    return trim_control(c) == F.lit("")


def parse_integer(c: Column | str, type_name: str = "bigint") -> Column:
    """Strictly parse text as an integer of ``type_name``; null unless the whole text is an
    optionally signed decimal integer that fits. ``12.50``, ``1 200`` and ``n/a`` give null."""
    c = col_(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(type_name))


def is_integer(c: Column | str, type_name: str = "bigint") -> Column:
    """True when ``parse_integer`` would give a value; never null."""
    return F.coalesce(parse_integer(c, type_name).isNotNull(), F.lit(False))


def parse_decimal_number(c: Column | str) -> Column:
    """Parse an optionally signed decimal number (digits, at most one point) as double; else null."""
    c = col_(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def exceeds(c: Column | str, threshold: int) -> Column:
    """True when decimal text, of any length, is a number above a whole threshold of zero or more.

    The whole part decides, and on a tie whether any digit of the fraction isn't zero; a double would
    round a long fraction away.
    """
    c = col_(c)
    whole = F.regexp_extract(c, r"^[+]?0*([0-9]*)", 1)
    limit = str(threshold)
    larger = (F.length(whole) > len(limit)) | ((F.length(whole) == len(limit)) & (whole > limit))
    tie = (whole == limit.lstrip("0")) & c.rlike(r"\.[0-9]*[1-9]")
    return F.coalesce(~c.startswith("-") & (larger | tie), F.lit(False))


def field(parts: Column, position: int) -> Column:
    """1-based field of a split line; null when the line is shorter."""
    return F.get(parts, position - 1)


def starts_with_ignore_case(c: Column | str, prefix: str) -> Column:
    """True when ``c`` starts with ``prefix`` compared case-insensitively.

    Only the first ``len(prefix)`` characters are lower-cased, so long names cost nothing extra.
    Null text never matches.
    """
    head = F.substring(col_(c), 1, len(prefix))
    return F.coalesce(F.lower(head) == F.lit(prefix.lower()), F.lit(False))


def render_fields(columns: list[Column | str], sep: str = ",", null_token: str = "null") -> Column:
    """Join values as text with ``sep``, writing ``null_token`` for a null, so fields never shift."""
    as_text = [col_(c).cast("string") for c in columns]
    return F.array_join(F.array(*as_text), sep, null_token)
