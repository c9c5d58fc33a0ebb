"""Edge cases on small hand-built tables: odd keys, nulls, ties, empty inputs and dirty lines."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfline.plans import catalog, landing, price_records
from tests.tables import landed, write_tables

TYPES = [(1, "furniture"), (2, " fish tank "), (3, "electric"), (4, "oral hygiene tool")]
PRODUCTS = [
    (1, "chair", 1, 100), (2, "table", 1, 200), (3, "fish tank (small)", 2, 250), (4, "Microwave", 3, 260),
    (5, "Washing machine", 3, 1000), (6, "Rice Cooker", 3, 220), (7, "Vacuum cleaner", 3, 300),
    (8, "Mystery box", 99, 5), (9, None, None, None),
]


@pytest.fixture()
def shop(spark, tmp_path):
    return write_tables(spark, str(tmp_path / "shop"), {"catalog_types": TYPES, "catalog_products": PRODUCTS})


def ids(df, col="product_id"):
    return sorted((r[col] for r in df.collect()), key=lambda v: (v is None, v))


def test_unknown_type_only_in_right_and_full(spark, shop):
    assert 8 not in ids(catalog.types_inner_join_products(spark, shop))
    assert 8 not in ids(catalog.types_left_join_products(spark, shop))
    assert 8 in ids(catalog.types_right_join_products(spark, shop))
    assert 8 in ids(catalog.types_full_join_products(spark, shop))
    left = catalog.types_left_join_products(spark, shop).collect()
    assert [r["product_type_id"] for r in left if r["product_id"] is None] == [4]
    totals = {r["product_type_id"]: r["total_price"] for r in catalog.catalog_total_per_type(spark, shop).collect()}
    assert totals == {1: 300.0, 2: 250.0, 3: 1780.0, 4: 0.0}


def test_nested_sides_keep_missing_side_null(spark, shop):
    rows = catalog.join_nested_sides(spark, shop).collect()
    empty_type = [r for r in rows if r["product_row"] is None]
    assert [r["type_row"]["product_type_id"] for r in empty_type] == [4]
    no_type = [r for r in rows if r["type_row"] is None]
    assert sorted(r["product_row"]["product_id"] for r in no_type) == [8, 9]
    stored_null = [r for r in no_type if r["product_row"]["product_id"] == 9][0]
    assert stored_null["product_row"]["product_name"] is None


def test_prefix_ignores_case_and_padding(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "p"), {"catalog_products": [
        (1, "RICE bowl", 1, 1), (2, "brown rice", 1, 1), (3, "  rice cooker", 1, 1), (4, "Arborice", 1, 1),
        (5, None, 1, 1), (6, "\tRiCe", 1, 1)]})
    assert ids(catalog.catalog_prefix_filter(spark, folder)) == [1, 3, 6]


def test_mean_over_uneven_partitions(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "m"), {"catalog_products": [
        (1, "a", 1, 1), (2, "b", 1, 2), (3, "c", 1, 3), (4, "d", 1, None)]})
    mean = catalog.catalog_mean_price(spark, folder).collect()[0]
    assert (mean["n"], mean["mean_price"]) == (3, 2.0)
    assert ids(catalog.catalog_above_mean(spark, folder)) == [2, 3]


def test_empty_table(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "e"), {})
    assert catalog.catalog_price_sum(spark, folder).collect()[0]["total"] == 0
    row = catalog.catalog_mean_price(spark, folder).collect()[0]
    assert row["n"] == 0 and row["mean_price"] is None
    assert catalog.catalog_above_mean(spark, folder).count() == 0
    assert landing.products_above_mean_price(spark, folder).count() == 0
    assert landing.merge_snapshots(spark, folder).count() == 0


def test_duplicate_type_ids_multiply_and_are_reported(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "d"), {
        "catalog_types": [(1, "b label"), (1, "a label"), (2, "x")],
        "catalog_products": [(10, "p", 1, 5)]})
    assert catalog.types_inner_join_products(spark, folder).count() == 2
    rep = catalog.check_type_ids_unique(spark, folder).collect()
    assert [(r["product_type_id"], r["rows"], r["labels"]) for r in rep] == [(1, 2, ["a label", "b label"])]
    from shelfline.sources.tables import catalog_types

    with pytest.raises(ValueError):
        catalog.require_unique_type_ids(catalog_types(spark, folder))


def test_null_keys_never_match_but_cogroup_once(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "n"), {
        "catalog_types": [(1, "a")],
        "catalog_products": [(10, "p", None, 5), (11, "q", None, 6), (12, "r", 1, 7)]})
    assert catalog.types_inner_join_products(spark, folder).count() == 1
    bags = {r["product_type_id"]: r for r in catalog.cogroup_type_bags(spark, folder).collect()}
    assert set(bags) == {1, None}
    assert bags[None]["type_names"] == [] and len(bags[None]["products"]) == 2
    assert ids(catalog.orphan_products(spark, folder)) == [10, 11]


LINES = [
    ("2026-01-01", "products-20260101-00000.csv", 1, "ProductId, ProductName, ProductTypeId, Price"),
    ("2026-01-01", "products-20260101-00000.csv", 2, "1, chair, 1, 100"),
    ("2026-01-01", "products-20260101-00000.csv", 3, "2, table, 1, 200"),
    ("2026-01-01", "products-20260101-00000.csv", 4, "   "),
    ("2026-01-01", "products-20260101-00000.csv", 5, "3, lamp, 2"),
    ("2026-01-01", "products-20260101-00000.csv", 6, "4, shelf, 2, n/a"),
    ("2026-01-01", "products-20260101-00000.csv", 7, "5,\tbox\t, 2 , 550, extra"),
    ("2026-01-01", "products-20260101-00000.csv", 8, "ProductId, ProductName, ProductTypeId, Price"),
    ("2026-01-01", "products-20260101-00000.csv", 9, "x7, bad id, 2, 3"),
    ("2026-01-01", "products-20260101-00000.csv", 10, "8, bad type, 2.5, 3"),
    ("2026-01-03", "products-20260103-00000.csv", 1, "1, chair, 1, 180"),
    ("2026-01-03", "products-20260103-00000.csv", 2, "1, chair, 1, 190"),
    ("2026-01-02", "products-20260102-00000.csv", 1, "1, chair, 1, 999"),
    ("2026-01-02", "products-20260102-00000.csv", 2, "6, Rice Bowl, 3, 12.50"),
]


@pytest.fixture()
def landing_folder(spark, tmp_path):
    rows = landed(LINES)
    # The 2026-01-02 file lands late, after the 2026-01-03 file.
    rows = [r if r[1] != dt.date(2026, 1, 2) else (*r[:5], dt.datetime(2026, 1, 9)) for r in rows]
    return write_tables(spark, str(tmp_path / "land"), {"landing_lines": rows, "catalog_types": TYPES,
                                                        "catalog_products": [(2, "table", 1, 200), (2, "table", 1, 200), (7, "old", 3, 1)]})


def test_line_statuses(spark, landing_folder):
    got = {r["line_id"]: r["status"] for r in landing.validate_product_lines(spark, landing_folder).collect()}
    assert [got[i] for i in range(1, 15)] == [
        "header", "valid", "valid", "blank", "short", "bad_price", "valid", "header", "bad_id", "bad_type",
        "valid", "valid", "valid", "bad_price"]


def test_merge_newest_date_wins_and_ties_break_on_line(spark, landing_folder):
    merged = {r["product_id"]: r for r in landing.merge_snapshots(spark, landing_folder).collect()}
    assert merged[1]["price"] == 190
    assert merged[5]["product_name"] == "box" and merged[5]["price"] == 550
    assert set(merged) == {1, 2, 5}
    again = landing.merged_lines(landing.valid_lines(spark, landing_folder, landing.LINE_ORDER))
    assert landing.merged_lines(again).count() == again.count()


def test_upsert_keeps_untouched_catalogue_rows_once(spark, landing_folder):
    rows = {(r["product_id"], r["price"], r["source_date"]) for r in landing.upsert_catalog(spark, landing_folder).collect()}
    assert (7, 1, None) in rows
    assert landing.upsert_catalog(spark, landing_folder).filter("product_id = 2").count() == 1
    asof = {r["product_id"]: r["price"] for r in landing.daily_catalog_refresh(spark, landing_folder, dt.date(2026, 1, 2)).collect()}
    assert asof[1] == 999


def test_split_by_price_keeps_raw_fields(spark, landing_folder):
    rows = landing.split_by_price(spark, landing_folder).collect()
    by_id = {r["product_id"]: r for r in rows}
    assert by_id["5"]["route"] == 2 and by_id["5"]["product_name"] == "\tbox\t"
    assert by_id["6"]["price"] == " 12.50" and by_id["6"]["route"] == 2
    assert "4" not in by_id and "3" not in by_id


def test_price_change_history_and_versions(spark, landing_folder):
    changes = [(r["snapshot_date"].isoformat(), r["old_price"], r["new_price"])
               for r in landing.price_change_history(spark, landing_folder).filter("product_id = 1").orderBy("snapshot_date", "new_price").collect()]
    assert changes == [("2026-01-02", 100, 999), ("2026-01-03", 999, 180), ("2026-01-03", 180, 190)]
    versions = [(r["price"], str(r["valid_from"]), str(r["valid_to"])) for r in
                landing.catalog_validity_ranges(spark, landing_folder).filter("product_id = 1").orderBy("valid_from").collect()]
    assert versions == [(100, "2026-01-01", "2026-01-02"), (999, "2026-01-02", "2026-01-03"), (190, "2026-01-03", "None")]


def test_file_delivery_report_lag(spark, landing_folder):
    rep = {r["file_name"]: r for r in landing.file_delivery_report(spark, landing_folder).collect()}
    assert rep["products-20260102-00000.csv"]["lag_days"] == 7
    assert rep["products-20260101-00000.csv"]["lines"] == 10


# Made-up price record payloads for the test.
RECORDS = [
    (1, dt.datetime(2026, 1, 1, 10), '{"UserID": "7", "Price": 10, "ProductId": 5, "EventTime": "2026-01-01T09:00:00Z"}'),
    (1, dt.datetime(2026, 1, 1, 10), '{"UserID": "7", "Price": 10, "ProductId": 5, "EventTime": "2026-01-01T09:00:00Z"}'),
    (2, dt.datetime(2026, 1, 3, 10), '{"Price": 2.5, "UserID": " 7", "EventTime": "2026-01-01T09:00:00Z"}'),
    (3, dt.datetime(2026, 1, 1, 11), '{"UserID": null, "Price": 3.0}'),
    (4, dt.datetime(2026, 1, 1, 12), '{"UserID": "8", "Price": "59.85"}'),
    (5, dt.datetime(2026, 1, 1, 13), '{"UserID": 8, "Price": 1.5, "EventTime": "yesterday"}'),
    (6, dt.datetime(2026, 1, 2, 13), '{"UserID": "", "Price": -1}'),
]


def test_price_record_fields_by_json_type(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "r"), {"price_records": RECORDS})
    pairs = sorted((r["user_id"], r["price"]) for r in price_records.extract_user_prices(spark, folder).collect())
    assert pairs == [("", -1.0), (" 7", 2.5), ("7", 10.0), ("7", 10.0)]
    totals = {r["user_id"]: (r["n"], r["total_price"]) for r in price_records.user_price_totals(spark, folder).collect()}
    assert totals == {"7": (1, 10.0), " 7": (1, 2.5), "": (1, -1.0)}
    late = [(r["record_id"], r["lag_hours"]) for r in price_records.late_price_records(spark, folder).collect()]
    assert late == [(2, 49.0)]
    daily = {str(r["day"]): (r["records"], r["users"]) for r in price_records.price_records_daily(spark, folder).collect()}
    assert daily == {"2026-01-01": (4, 2), "2026-01-02": (1, 1), "2026-01-03": (1, 1)}


def test_merge_on_missing(spark, landing_folder):
    kept = {r["product_id"] for r in landing.merge_snapshots(spark, landing_folder).collect()}
    dropped = {r["product_id"] for r in landing.merge_snapshots(spark, landing_folder, on_missing="drop").collect()}
    assert kept == {1, 2, 5} and dropped == {1}
    with pytest.raises(Exception):
        landing.merge_snapshots(spark, landing_folder, on_missing="error").collect()
    with pytest.raises(ValueError):
        landing.merge_snapshots(spark, landing_folder, on_missing="maybe")


def test_decimal_prices_may_lack_digits_on_one_side_of_the_point(spark, scratch):
    prices = ["12.50", ".5", "12.", ".", "600.", "+600.5", "-600.", "", "1.2.3", "550.", "550.01"]
    lines = [("2026-01-01", "products-20260101-00000.csv", i, f"{i}, lamp, 1, {price}") for i, price in enumerate(prices)]
    folder = write_tables(spark, f"{scratch}/prices", {"landing_lines": landed(lines)})
    got = {r.price.strip(): r.route for r in landing.split_by_price(spark, folder).collect()}
    assert got == {"12.50": 2, ".5": 2, "12.": 2, "600.": 1, "+600.5": 1, "-600.": 2, "550.": 2, "550.01": 1}
