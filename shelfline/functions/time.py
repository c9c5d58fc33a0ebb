"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
SPACED_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC\z"


def _utc_wall_clock(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' as a UTC instant; null when not a valid date and time."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX"))


def parse_iso_utc(c: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ssZ' to a timestamp; anything else is null."""
    return F.when(c.rlike(ISO_UTC_PATTERN), _utc_wall_clock(F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8))))


def parse_utc_timestamp(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss UTC' or 'yyyy-MM-ddTHH:mm:ssZ' to a timestamp; anything else is null."""
    return (F.when(c.rlike(SPACED_UTC_PATTERN), _utc_wall_clock(F.substring(c, 1, 19)))
            .otherwise(parse_iso_utc(c)))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def hours_between(later: Column, earlier: Column) -> Column:
    """Difference of two instants in hours, as double, to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(3_600_000_000.0)
