"""Streaming jobs: results independent of arrival order, exactly once across restarts."""

from __future__ import annotations

import datetime as dt
from shelfline.streaming import price_records as price_stream
from tests.tables import SCHEMAS, landed


def _land(spark, folder: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, SCHEMAS["landing_lines"]).coalesce(1).write.mode("append").parquet(folder)


def _run(query) -> None:
    for q in query if isinstance(query, tuple) else (query,):
        q.awaitTermination()


NEW = landed([
    ("2026-01-03", "products-20260103-00000.csv", 1, "1, chair, 1, 180"),
    ("2026-01-03", "products-20260103-00000.csv", 2, "2, table, 1, 260"),
    ("2026-01-03", "products-20260103-00000.csv", 3, "oops"),
])
# Arrives after the newer file, for an older date.
LATE = [(10 + r[0], *r[1:]) for r in landed([
    ("2026-01-01", "products-20260101-00000.csv", 1, "1, chair, 1, 100"),
    ("2026-01-01", "products-20260101-00000.csv", 2, "3, lamp, 2, 50"),
])]


def test_user_totals_stream_counts_copies_once(spark, scratch):
    recs, ckpt, target = (f"{scratch}/{n}" for n in ("recs", "ckpt", "target"))
    at = dt.datetime(2026, 1, 1, 10)
    # Made-up price records for the test; record 1 is delivered twice.
    rows = [(1, at, '{"UserID": "7", "Price": 10}'), (1, at, '{"UserID": "7", "Price": 10}'),
            (2, at + dt.timedelta(hours=1), '{"UserID": "7", "Price": 5.5}'),
            (3, at + dt.timedelta(hours=2), '{"UserID": "8", "Price": "1"}')]
    df = spark.createDataFrame(rows, price_stream.RECORD_SCHEMA)
    df.limit(2).coalesce(1).write.mode("append").parquet(recs)
    _run(price_stream.user_totals_stream(price_stream.price_record_stream(spark, recs), target, ckpt))
    df.coalesce(1).write.mode("append").parquet(recs)
    _run(price_stream.user_totals_stream(price_stream.price_record_stream(spark, recs), target, ckpt))
    got = [tuple(r) for r in price_stream.read_user_totals(spark, target).collect()]
    assert got == [("7", 2, 15.5, 7.75)]


def test_a_record_five_days_out_of_order_counts_once(spark, scratch):
    recs, ckpt, target = (f"{scratch}/{n}" for n in ("recs", "ckpt", "target"))
    at = dt.datetime(2026, 1, 10, 10)
    # Made-up price records for the test.
    late = [(2, at - dt.timedelta(days=5), '{"UserID": "7", "Price": 5}')]
    for rows in ([(1, at, '{"UserID": "7", "Price": 10}')], [(3, at, '{"UserID": "8", "Price": 1}')], late, late):
        spark.createDataFrame(rows, price_stream.RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(recs)
        _run(price_stream.user_totals_stream(price_stream.price_record_stream(spark, recs), target, ckpt))
    got = sorted(tuple(r) for r in price_stream.read_user_totals(spark, target).collect())
    assert got == [("7", 2, 15.0, 7.5), ("8", 1, 1.0, 1.0)]
