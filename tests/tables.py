"""Small hand-built tables written as a folder of Parquet tables, like the real inputs."""

from __future__ import annotations

import datetime as dt
import os

SCHEMAS = {
    "catalog_types": "product_type_id int, product_type string",
    "catalog_products": "product_id bigint, product_name string, product_type_id int, price int",
    "landing_lines": ("line_id bigint, snapshot_date date, file_name string, line_no int, value string, "
                      "loaded_at timestamp"),
    "price_records": "record_id bigint, received_at timestamp, payload string",
    "vote_exports": "id string, creation_date string, post_id string, vote_type_id string",
}


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table (rows in the column order of SCHEMAS); absent tables are written empty."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def landed(lines: list[tuple[str, str, int, str]], loaded: dt.datetime | None = None) -> list[tuple]:
    """Landed-line rows from (snapshot date, file name, line number, text)."""
    out = []
    for i, (day, file_name, line_no, value) in enumerate(lines, start=1):
        d = dt.date.fromisoformat(day)
        at = loaded or dt.datetime.combine(d + dt.timedelta(days=1), dt.time(2, 0))
        out.append((i, d, file_name, line_no, value, at))
    return out
