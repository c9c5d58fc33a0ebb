"""Landed snapshot lines: classification and typed parsing.

A landed line is one line of a delivered ``products-yyyyMMdd-NNNNN.csv`` file. Its expected form is
``ProductId, ProductName, ProductTypeId, Price``. Files are dirty: headers appear anywhere (or not at
all), lines may be blank, fields padded, short, extra or malformed. Every line gets one status:

``blank``     nothing left after trimming characters up to U+0020
``header``    contains the header text
``short``     fewer than four comma-separated fields
``bad_id``    field 1 is not an optionally signed decimal integer fitting bigint
``bad_type``  field 3 is not one fitting int
``bad_price`` field 4 is not one fitting int
``valid``     otherwise; fields after the fourth are ignored and field 2 may be anything

The parse is one projection over the scan, so it stays inside whole-stage code generation and
costs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import field, is_blank, is_integer, parse_integer, trim_control

# The header line of a product snapshot file.
PRODUCT_HEADER = "ProductId, ProductName, ProductTypeId, Price"

STATUS_BLANK = "blank"
STATUS_HEADER = "header"
STATUS_SHORT = "short"
STATUS_BAD_ID = "bad_id"
STATUS_BAD_TYPE = "bad_type"
STATUS_BAD_PRICE = "bad_price"
STATUS_VALID = "valid"

PRODUCT_COLUMNS = ["product_id", "product_name", "product_type_id", "price"]


def _fields(value: Column) -> Column:
    return F.split(value, ",")


def parse_once(lines: DataFrame, keep: list[str]) -> DataFrame:
    """The landed columns in ``keep`` plus the parse of ``value``, computed once per line.

    Adds ``blank``, ``header``, ``n_fields`` and the leniently typed ``product_id``,
    ``product_name``, ``product_type_id`` and ``price`` (null when missing or malformed). The
    parse is emitted by a one-row generator: a later filter on its results cannot be pushed
    below it and re-evaluated, so each line is split, trimmed and cast exactly once.
    """
    parts = _fields(F.col("value"))
    split = lines.select(*keep, "value", F.size(parts).alias("__n"),
                         *[trim_control(field(parts, i)).alias(f"__f{i}") for i in (1, 2, 3, 4)])
    t1, t2, t3, t4 = (F.col(f"__f{i}") for i in (1, 2, 3, 4))
    parsed = F.struct(
        is_blank("value").alias("blank"),
        F.col("value").contains(PRODUCT_HEADER).alias("header"),
        F.col("__n").alias("n_fields"),
        parse_integer(t1, "bigint").alias("product_id"),
        t2.alias("product_name"),
        parse_integer(t3, "int").alias("product_type_id"),
        parse_integer(t4, "int").alias("price"),
    )
    return split.select(*keep, "value", F.inline(F.array(parsed)))


def status_of_parsed() -> Column:
    """Status from the columns of ``parse_once``; the first rule that applies wins."""
    return (
        F.when(F.col("blank"), F.lit(STATUS_BLANK))
        .when(F.col("header"), F.lit(STATUS_HEADER))
        .when(F.col("n_fields") < 4, F.lit(STATUS_SHORT))
        .when(F.col("product_id").isNull(), F.lit(STATUS_BAD_ID))
        .when(F.col("product_type_id").isNull(), F.lit(STATUS_BAD_TYPE))
        .when(F.col("price").isNull(), F.lit(STATUS_BAD_PRICE))
        .otherwise(F.lit(STATUS_VALID))
    )


def line_status(value: Column | str = "value") -> Column:
    """Status of one landed line as a single column expression (for use inside other projections)."""
    value = F.col(value) if isinstance(value, str) else value
    parts = _fields(value)
    return (
        F.when(is_blank(value), F.lit(STATUS_BLANK))
        .when(value.contains(PRODUCT_HEADER), F.lit(STATUS_HEADER))
        .when(F.size(parts) < 4, F.lit(STATUS_SHORT))
        .when(~is_integer(trim_control(field(parts, 1)), "bigint"), F.lit(STATUS_BAD_ID))
        .when(~is_integer(trim_control(field(parts, 3)), "int"), F.lit(STATUS_BAD_TYPE))
        .when(~is_integer(trim_control(field(parts, 4)), "int"), F.lit(STATUS_BAD_PRICE))
        .otherwise(F.lit(STATUS_VALID))
    )


def is_data_line(value: Column | str = "value") -> Column:
    """Neither blank nor a header: a line that should hold a product."""
    value = F.col(value) if isinstance(value, str) else value
    return ~is_blank(value) & ~value.contains(PRODUCT_HEADER)


def classify_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Landed lines (columns in ``keep``, all by default) with the parse and their ``status``."""
    keep = [c for c in (keep if keep is not None else lines.columns) if c != "value"]
    return parse_once(lines, keep).withColumn("status", status_of_parsed())


def parse_lines_lenient(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every data line (not blank, not a header) with typed fields; bad values become null."""
    keep = keep if keep is not None else ["line_id", "file_name"]
    return (parse_once(lines, keep).filter(~F.col("blank") & ~F.col("header"))
            .select(*keep, *PRODUCT_COLUMNS))


def product_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid product lines as typed rows, with the landed columns named in ``keep``.

    Invalid lines are left out; ``quarantine_lines`` returns them.
    """
    keep = keep if keep is not None else ["line_id", "snapshot_date", "file_name", "line_no", "loaded_at"]
    valid = (~F.col("blank") & ~F.col("header") & (F.col("n_fields") >= 4) & F.col("product_id").isNotNull()
             & F.col("product_type_id").isNotNull() & F.col("price").isNotNull())
    return parse_once(lines, keep).filter(valid).select(*keep, *PRODUCT_COLUMNS)


def repair_lines(quarantined: DataFrame) -> DataFrame:
    """Quarantined lines that are right once the extra commas are taken as part of the name.

    Such a line has more than four fields, an id in the first, and type id and price in the last two.
    """
    parts = _fields(F.col("value"))
    at = {"product_id": (F.get(parts, 0), "bigint"), "product_type_id": (F.try_element_at(parts, F.lit(-2)), "int"), "price": (F.try_element_at(parts, F.lit(-1)), "int")}
    name = trim_control(F.array_join(F.slice(parts, 2, F.size(parts) - 3), ","))
    typed = [parse_integer(trim_control(text), kind).alias(c) for c, (text, kind) in at.items()]
    return (quarantined.filter(F.size(parts) > 4).select(*quarantined.columns, *typed, name.alias("product_name"))
            .dropna(subset=list(at)))


def load_strict(lines: DataFrame) -> DataFrame:
    """product_id, product_name and price of every data line; one malformed line fails the whole job.

    The check is a filter, so it covers every field of every line, whichever columns are used later.
    """
    status = status_of_parsed()
    fault = F.raise_error(F.concat(F.lit("malformed product line ("), status, F.lit("): "), F.col("value")))
    data = parse_once(lines, []).filter(~status.isin(STATUS_BLANK, STATUS_HEADER))
    return data.filter(F.when(status != STATUS_VALID, fault).otherwise(F.lit(True))).select("product_id", "product_name", "price")


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Data lines that fail to parse, with where they came from and why."""
    keep = ["line_id", "file_name", "line_no"]
    return (classify_lines(lines, keep)
            .filter(~F.col("status").isin(STATUS_VALID, STATUS_BLANK, STATUS_HEADER))
            .select("line_id", "file_name", "line_no", "value", "status"))
