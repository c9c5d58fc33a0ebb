"""The jobs on a tiny product catalogue, against outputs worked out by hand.

The catalogue: seven products of four types, an older snapshot equal to it and a newer snapshot
that reprices four products and adds five. Files use a comma and a space between fields.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from shelfline.plans import catalog, landing
from tests.tables import write_tables

HEADER = "ProductId, ProductName, ProductTypeId, Price"
BASE = [(1, "chair", 1, 100), (2, "table", 1, 200), (3, "fish tank (small)", 2, 250), (4, "Microwave", 3, 260),
        (5, "Washing machine", 3, 1000), (6, "Rice Cooker", 3, 220), (7, "Vacuum cleaner", 3, 300)]
NEW = [(1, "chair", 1, 180), (2, "table", 1, 260), (3, "fish tank (small)", 2, 550), (4, "Microwave", 3, 260),
       (5, "Washing machine", 3, 1000), (6, "Rice Cooker", 3, 220), (7, "Vacuum cleaner", 3, 450),
       (8, "Dishwasher", 3, 1800), (9, "ToothBrush", 4, 220), (10, "Plastic razor", 4, 10),
       (11, "Electric razor", 3, 100), (12, "Fridge", 3, 850)]
TYPES = [(1, "furniture"), (2, "fish tank"), (3, "electric"), (4, "oral hygiene tool")]


def _file(day: str, name: str, products: list[tuple], first_id: int) -> list[tuple]:
    d = dt.date.fromisoformat(day)
    at = dt.datetime.combine(d + dt.timedelta(days=1), dt.time(1))
    lines = [HEADER] + [", ".join(str(v) for v in p) for p in products]
    return [(first_id + i, d, name, i + 1, line, at) for i, line in enumerate(lines)]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("base"))
    return write_tables(spark, folder, {"catalog_types": TYPES, "catalog_products": BASE,
                                        "landing_lines": _file("2022-08-21", "products.csv", BASE, 1)})


@pytest.fixture(scope="module")
def snapshots(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("snap"))
    lines = (_file("2022-08-21", "products-20220821.csv", BASE, 1)
             + _file("2022-08-22", "products-20220822.csv", NEW, 100))
    return write_tables(spark, folder, {"catalog_types": TYPES, "catalog_products": BASE, "landing_lines": lines})


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


def test_select_and_where(spark, base):
    sel = _rows(landing.select_products(spark, base, dt.date(2022, 8, 21)))
    assert len(sel) == 7 and sel[0] == (1, "CHAIR", 100, "20220821")
    assert _rows(landing.where_products(spark, base, "rice", dt.date(2022, 8, 21))) == [(6, "RICE COOKER", 220, "20220821")]


def test_joins(spark, base):
    want = [(1, "chair", 100, "furniture"), (2, "table", 200, "furniture"), (3, "fish tank (small)", 250, "fish tank"),
            (4, "Microwave", 260, "electric"), (5, "Washing machine", 1000, "electric"), (6, "Rice Cooker", 220, "electric"),
            (7, "Vacuum cleaner", 300, "electric")]
    assert _rows(landing.join_products(spark, base)) == want
    assert _rows(landing.lookup_type_names(spark, base)) == want
    kinds = landing.cogroup_join_products(spark, base)
    for kind, extra in [("inner", []), ("right", []), ("left", [(None, None, None, "oral hygiene tool")]),
                        ("full", [(None, None, None, "oral hygiene tool")])]:
        got = _rows(kinds.filter(F.col("join_kind") == kind).drop("join_kind"))
        assert got == want + extra, kind


def test_grouped_listing_and_totals(spark, base):
    blocks = {r["product_type"]: r["block"].split("\n") for r in landing.grouped_type_listing(spark, base).collect()}
    assert {k: len(v) for k, v in blocks.items()} == {"furniture": 2, "fish tank": 1, "electric": 4}
    assert blocks["furniture"] == ["1,chair,100,furniture", "2,table,200,furniture"]
    totals = _rows(landing.total_price_per_type(spark, base))
    assert totals == [(1, "furniture", 300.0), (2, "fish tank", 250.0), (3, "electric", 1780.0), (4, "oral hygiene tool", 0.0)]


def test_above_mean(spark, base):
    assert [r[0] for r in _rows(landing.products_above_mean_price(spark, base))] == [5]


def test_merge_and_union(spark, snapshots):
    assert _rows(landing.merge_snapshots(spark, snapshots)) == sorted(NEW)
    assert landing.union_snapshots(spark, snapshots).count() == 19


def test_split_of_new_snapshot(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "new"), {"landing_lines": _file("2022-08-22", "products-20220822.csv", NEW, 1)})
    routed = landing.split_by_price(spark, folder).collect()
    assert sorted(int(r["product_id"]) for r in routed if r["route"] == 1) == [5, 8, 12]
    second = sorted(int(r["product_id"]) for r in routed if r["route"] == 2)
    assert len(second) == 9 and 3 in second


def test_catalogue_stamp_and_split(spark, base):
    stamped = _rows(catalog.stamp_catalog_rows(spark, base, dt.date(2022, 8, 21)))
    assert stamped[0] == (1, "CHAIR", 100, "20220821")
    routes = {r["product_id"]: r["route"] for r in catalog.catalog_split_by_price(spark, base).collect()}
    assert [k for k, v in sorted(routes.items()) if v == 1] == [5]
