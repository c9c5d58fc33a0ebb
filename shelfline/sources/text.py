"""Delimited text in: scanning lines, dropping headers, splitting and typing fields.

Text exists only at the edge. Lines are read with ``spark.read.text`` (one row per line, split
across tasks by file block), cleaned with column filters and typed with column casts, all inside
one scan stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.functions.text import field, is_blank, parse_integer, trim_control


def scan_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of the given text files or folders: column ``value``."""
    return spark.read.text(paths)


def scan_lines_tagged(spark: SparkSession, paths: str | list[str], name: str = "source") -> DataFrame:
    """Lines with the path of the file each came from, for lineage across a multi-file scan."""
    return spark.read.text(paths).select("value", F.col("_metadata.file_path").alias(name))


def drop_header_lines(lines: DataFrame, header: str, column: str = "value") -> DataFrame:
    """Drop blank lines and every line containing the header text, wherever it occurs."""
    return lines.filter(~is_blank(column) & ~F.col(column).contains(header))


def literal_table(spark: SparkSession, rows: list[tuple], schema: str | StructType) -> DataFrame:
    """A small table from in-memory values, e.g. a label dimension to join against."""
    return spark.createDataFrame(rows, schema)


_INTEGRAL = {"tinyint", "smallint", "int", "integer", "bigint", "long", "short", "byte"}


def load_typed(lines: DataFrame, schema: StructType, sep: str = ",", strict: bool = True,
               column: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Split each line on ``sep``, trim every field and cast it by position to ``schema``.

    Fields after the schema's last are ignored. ``strict`` fails the job on a short line or a
    value that does not parse; otherwise such values become null. Integer fields accept only an
    optionally signed run of decimal digits. Checks are column expressions, so a strict load only
    checks the columns a query goes on to use; select all of them to validate whole lines.
    """
    parts = F.split(F.col(column), sep)
    n = len(schema.fields)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = trim_control(field(parts, i + 1))
        type_name = f.dataType.simpleString()
        typed = parse_integer(raw, type_name) if type_name in _INTEGRAL else raw.try_cast(f.dataType)
        if strict:
            bad = raw.isNull() | (typed.isNull() & raw.isNotNull())
            typed = F.when(bad, F.raise_error(F.concat(F.lit(f"cannot read field {f.name} of line: "),
                                                       F.col(column)))).otherwise(typed)
        cols.append(typed.cast(f.dataType).alias(f.name))
    return lines.select(*cols, *(keep or [])) if n else lines


def load_raw_fields(lines: DataFrame, names: list[str], sep: str = ",", column: str = "value") -> DataFrame:
    """The first ``len(names)`` fields as untrimmed text; lines with fewer fields are dropped."""
    parts = F.split(F.col(column), sep)
    return (lines.filter(F.size(parts) >= len(names))
            .select(*[field(parts, i + 1).alias(n) for i, n in enumerate(names)]))
