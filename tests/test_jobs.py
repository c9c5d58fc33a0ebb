"""Batch jobs write their outputs with the right headers and resume after a stop."""

from __future__ import annotations

import datetime as dt
import glob
import os

from shelfline.plans import jobs
from shelfline.sources.tables import catalog_products
from tests.compare import assert_same_bag, spark_rows


def _first_line(path: str) -> str:
    files = sorted(glob.glob(os.path.join(path, "part-*")))
    assert len(files) == 1, path
    with open(files[0]) as fh:
        return fh.readline().rstrip("\n")


def test_batch_run_writes_every_output_and_resumes(spark, sf0001, scratch):
    out = f"{scratch}/batch"
    ledger = jobs.catalog_batch_run(spark, sf0001, out)
    finished = {r["job"]: r["finished_at"] for r in ledger.collect()}
    assert set(finished) >= {"select_products", "merge_snapshots", "upsert_catalog", "split_by_price"}
    assert _first_line(f"{out}/select_products") == jobs.SELECT_HEADER
    assert _first_line(f"{out}/join_products") == jobs.JOIN_HEADER
    assert _first_line(f"{out}/total_price_per_type") == jobs.TOTALS_HEADER
    assert _first_line(f"{out}/products_above_mean_price") == "product_id, product_name, product_type_id, price"
    for kind in ("inner", "left", "right", "full"):
        assert _first_line(f"{out}/group_{kind}_join_products") == jobs.JOIN_HEADER
    for route in (1, 2):
        assert _first_line(f"{out}/partition_products-{route}") == jobs.PRODUCT_HEADER
    again = {r["job"]: r["finished_at"] for r in jobs.catalog_batch_run(spark, sf0001, out).collect()}
    assert again == finished
    later = jobs.catalog_batch_run(spark, sf0001, out, as_of=dt.date(2026, 2, 16))
    assert set(jobs.StateHistory(spark, f"{out}/catalog_state").runs("states")) == {dt.date(2026, 2, 15), dt.date(2026, 2, 16)}
    assert later.count() == len(finished) and later.agg({"finished_at": "min"}).first()[0] > max(finished.values())
    current = jobs.current_catalog_path(spark, out)
    assert current is not None and spark.read.parquet(current).count() > 0


def test_export_by_type_reads_back_unchanged(spark, odd, scratch):
    back = jobs.export_catalog_by_type(spark, odd, f"{scratch}/export")
    assert_same_bag(spark_rows(back), spark_rows(catalog_products(spark, odd)), "export")
    assert os.path.isdir(f"{scratch}/export/catalog_by_type/product_type_id=__HIVE_DEFAULT_PARTITION__")
    again = jobs.export_catalog_by_type(spark, odd, f"{scratch}/export")
    assert again.count() == catalog_products(spark, odd).count()


def test_sharded_outputs_start_each_part_with_the_header(spark, sf0001, scratch):
    jobs.run_select_products(spark, sf0001, f"{scratch}/sharded", single_file=False)
    parts = sorted(glob.glob(f"{scratch}/sharded/select_products/part-*"))
    assert parts
    for part in parts:
        with open(part) as fh:
            assert fh.readline().rstrip("\n") == jobs.SELECT_HEADER
    body = sum(len(open(p).read().splitlines()) - 1 for p in parts)
    assert body == jobs.landing.select_products(spark, sf0001).count()


def test_command_line_query_and_names(spark, sf0001, scratch):
    from shelfline import cli

    names = cli.available_queries()
    assert {"merge_snapshots", "catalog_total_per_type", "user_price_totals", "scalar_strings"} <= set(names)
    cli.main(["query", "--tables", sf0001, "--name", "catalog_total_per_type", "--out", f"{scratch}/q"])
    assert spark.read.parquet(f"{scratch}/q").count() == 40


def test_upsert_job_equals_upsert_query(spark, sf0001, scratch):
    path = jobs.run_upsert_catalog(spark, sf0001, f"{scratch}/up", "20260215")
    assert_same_bag(spark_rows(spark.read.parquet(path)), spark_rows(jobs.landing.upsert_catalog(spark, sf0001)), "upsert")
    assert jobs.run_upsert_catalog(spark, sf0001, f"{scratch}/up", "20260215") == path


def test_daily_refresh_job_equals_query_and_reruns(spark, sf0001, scratch):
    import datetime as dt

    day = dt.date(2026, 2, 15)
    path = jobs.run_daily_catalog_refresh(spark, sf0001, f"{scratch}/daily", day)
    want = spark_rows(jobs.landing.daily_catalog_refresh(spark, sf0001, day))
    assert_same_bag(spark_rows(spark.read.parquet(path)), want, "daily")
    jobs.run_daily_catalog_refresh(spark, sf0001, f"{scratch}/daily", day)
    assert_same_bag(spark_rows(spark.read.parquet(path)), want, "daily rerun")
    for other in (dt.date(2026, 2, 17), dt.date(2026, 2, 14)):  # the next run, and one for an earlier date
        path = jobs.run_daily_catalog_refresh(spark, sf0001, f"{scratch}/daily", other)
        assert_same_bag(spark_rows(spark.read.parquet(path)), spark_rows(jobs.landing.daily_catalog_refresh(spark, sf0001, other)), str(other))


def test_redelivery_job_writes_the_differing_lines(spark, scratch):
    from tests.tables import SCHEMAS

    at = [dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 3), dt.datetime(2026, 1, 5)]
    deliveries = [["a", "a", "a", "b", ""], ["b", "a", "a", "a", "a", "a", "c"], ["c", "b", "a"]]
    rows = [(i, dt.date(2026, 1, 1), "products-20260101-00000.csv", i, line, t) for t, lines in zip(at, deliveries, strict=True) for i, line in enumerate(lines)]
    rows += [(99, dt.date(2026, 1, 1), "products-20260101-00001.csv", 1, "once", at[0])]
    spark.createDataFrame(rows, SCHEMAS["landing_lines"]).write.parquet(f"{scratch}/in/landing_lines.parquet")
    jobs.run_redelivery_check(spark, f"{scratch}/in", f"{scratch}/out")
    changes = {(r.loaded_at, r.value, r.surplus) for r in spark.read.parquet(f"{scratch}/out/redelivery_changes").collect()}
    assert changes == {(at[1], "a", 2), (at[1], "c", 1), (at[1], "", -1), (at[2], "a", -4)}
    report = {(r.loaded_at, r.previous_loaded_at, r.lines_kept, r.lines_added, r.lines_removed) for r in spark.read.parquet(f"{scratch}/out/redelivery_check").collect()}
    assert report == {(at[1], at[0], 4, 3, 1), (at[2], at[1], 3, 0, 4)}


def test_command_line_batch_sharded(spark, sf0001, scratch):
    from shelfline import cli

    cli.main(["batch", "--tables", sf0001, "--out", f"{scratch}/cli", "--sharded"])
    parts = sorted(glob.glob(f"{scratch}/cli/join_products/part-*"))
    assert parts
    for part in parts:
        with open(part) as fh:
            assert fh.readline().rstrip("\n") == jobs.JOIN_HEADER
    assert jobs.current_catalog_path(spark, f"{scratch}/cli") is not None
