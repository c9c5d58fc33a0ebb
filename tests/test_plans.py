"""Plan shape: where Python runs, what is broadcast, what shuffles, and partition-count independence."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import DataFrame

from shelfline.plans import catalog, landing, price_records
from shelfline.sources.tables import landing_lines
from tests.compare import assert_same_bag, spark_rows

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "AggregateInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _queries(module):
    out = []
    for n, f in inspect.getmembers(module, inspect.isfunction):
        params = list(inspect.signature(f).parameters.values())
        if (f.__module__ == module.__name__ and not n.startswith("_") and [p.name for p in params[:2]] == ["spark", "folder"]
                and inspect.signature(f).return_annotation in ("DataFrame", DataFrame)
                and all(p.default is not inspect.Parameter.empty for p in params[2:])):
            out.append((n, f))
    return out


def test_lookup_join_broadcasts(spark, sf0001):
    assert "BroadcastHashJoin" in _plan(landing.lookup_type_names(spark, sf0001))


@pytest.mark.parametrize("query", [catalog.catalog_split_by_price, landing.union_all_catalog_sources,
                                   landing.split_by_price, catalog.stamp_catalog_rows])
def test_routing_and_unions_do_not_shuffle(spark, sf0001, query):
    assert "Exchange" not in _plan(query(spark, sf0001))


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_type_joins_never_shuffle_product_rows(spark, sf0001, how):
    df = getattr(catalog, f"types_{how}_join_products")(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" in text
    # Any shuffle only carries distinct type ids (a keys-only aggregate), never product rows.
    for line in text.splitlines():
        if "Exchange hashpartitioning" in line:
            assert "product_type_id" in line and "product_name" not in line


@pytest.mark.parametrize("query", [landing.merge_snapshots, landing.catalog_validity_ranges,
                                   price_records.user_price_totals, catalog.cogroup_type_bags])
def test_results_do_not_depend_on_partition_count(spark, sf001, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = spark_rows(query(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = spark_rows(query(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_bag(few, many, query.__name__)


def test_cogroup_kinds_equal_plain_joins(spark, sf001):
    kinds = landing.cogroup_join_products(spark, sf001)
    right = kinds.filter("join_kind = 'right'").drop("join_kind")
    assert_same_bag(spark_rows(right), spark_rows(landing.join_products(spark, sf001)), "right")
    inner = kinds.filter("join_kind = 'inner'").drop("join_kind")
    assert_same_bag(spark_rows(inner), spark_rows(landing.lookup_type_names(spark, sf001)), "inner")


def test_settings_scale_with_input():
    from shelfline.session import settings_for_input

    small = settings_for_input(10 * 1024**3)
    big = settings_for_input(100 * 1024**4)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)


@pytest.mark.parametrize("query", [landing.catalog_validity_ranges, landing.price_change_history, landing.snapshot_diff,
                                   landing.upsert_catalog, landing.catalog_reconciliation])
def test_lines_are_read_once(spark, sf0001, query):
    plan = query(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate inline") == 1


def test_json_is_parsed_once(spark, sf0001):
    for query in (price_records.late_price_records, price_records.extract_user_prices):
        plan = query(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.lower().count("parsejson(") + plan.lower().count("parse_json(") == 1


def test_joined_kinds_read_the_lines_once(spark, sf0001, monkeypatch):
    read = []
    monkeypatch.setattr(landing, "landing_lines", lambda spark, folder: read.append(folder) or landing_lines(spark, folder))
    plan = landing.cogroup_join_products(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert len(read) == 1 and "landing_lines.parquet" not in plan  # the rest comes from the lines written once
