"""Reports over one small shop, against rows worked out by hand.

The shop is made up: four delivered files with faults, reprices and a product whose last line wins, a
catalogue that partly disagrees with them, and a few price records.
"""

from __future__ import annotations

import datetime as dt

import pytest

from shelfline.plans import landing, price_records
from tests.tables import landed, write_tables

JAN, FEB, MAR = "2026-01-01", "2026-02-01", "2026-03-31"
FILES = {
    (JAN, "a.csv"): [
        "ProductId, ProductName, ProductTypeId, Price", "1, chair, 1, 100", "2, table, 1, 200", "3,fish tank,2,250", "x,chair,1,5", " ", "4,lamp,9,40", "6,cup,2,8",
    ],
    (FEB, "b.csv"): ["2,table,1,220", "5,pen,2", "5,pen,2,12.5", "5,pen,,3"],
    (MAR, "c.csv"): ["1,chair,1,100", "2,Table,1,200", "5,pen,2,3", "5,pen,2,4", "6,cup,2,8"],
    (MAR, "d.csv"): ["1,chair,1,90"],
}
TYPES = [(1, " furniture "), (2, "tanks"), (2, "tanks"), (7, "unused")]
PRODUCTS = [
    (1, "chair", 1, 90), (1, "chair", 1, 91), (2, "table", 1, 200), (3, "fish tank", 2, None), (8, "box", 1, 10), (8, "box", 1, 10), (9, None, None, None), (9, None, None, None),
]
RECORDS = [
    (1, '{"ProductId": 2, "Price": 210.5, "EventTime": "2026-02-01T00:00:00Z"}'), (1, '{"ProductId": 2, "Price": 210.5, "EventTime": "2026-02-01T00:00:00Z"}'),
    (2, '{"ProductId": 1, "Price": 95, "EventTime": "2026-03-30T23:59:59Z"}'), (3, '{"ProductId": 1, "Price": 80, "EventTime": "2025-12-31T10:00:00Z"}'),
    (4, '{"ProductId": 1, "EventTime": "2026-03-30T10:00:00Z"}'), (5, '{"ProductId": 8, "Price": 7, "EventTime": "2026-04-01T00:00:00Z"}'),
]
VOTES = [
    ("1", "2026-01-01 23:59:59 UTC", "5", "2"), ("1", "2026-01-01 23:59:59 UTC", "5", "2"), ("2", "2026-01-01T00:00:00Z", "6", " 2 "), ("3", "yesterday", "7", None),
]


def day(text):
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    at = dt.datetime(2026, 4, 2)
    lines = landed([(date, name, i, line) for (date, name), file in FILES.items() for i, line in enumerate(file, 1)])
    return write_tables(spark, str(tmp_path_factory.mktemp("shop")), {
        "catalog_types": TYPES, "catalog_products": PRODUCTS, "landing_lines": lines, "price_records": [(i, at, payload) for i, payload in RECORDS], "vote_exports": VOTES,
    })


def test_price_history(spark, shop):
    got = {r.product_id: [(x.snapshot_date.isoformat(), x.price) for x in r.history] for r in landing.price_history_per_product(spark, shop).collect()}
    assert got == {
        1: [(JAN, 100), (MAR, 90)], 2: [(JAN, 200), (FEB, 220), (MAR, 200)], 3: [(JAN, 250)], 4: [(JAN, 40)], 5: [(MAR, 4)], 6: [(JAN, 8), (MAR, 8)],
    }


def test_repeated_records_count_once(spark, shop):
    assert sorted((r.record_id, r.payload) for r in price_records.dedupe_price_records(spark, shop).collect()) == sorted(set(RECORDS))
