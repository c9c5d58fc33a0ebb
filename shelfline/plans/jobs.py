"""Catalogue batch jobs that write their outputs.

Each ``run_*`` function computes one query from ``shelfline.plans`` and writes what the job
delivers: delimited text files with literal headers, quarantine tables of bad lines, Parquet
tables. Every write replaces its output, so a job that stopped half-way is simply run again.

``catalog_batch_run`` runs all of them over one table folder and records each finished job in a
small ledger table; a rerun after a stop skips the jobs already recorded.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.plans import catalog, landing, price_records, votes
from shelfline.plans.state_history import StateHistory
from shelfline.session import state_dir
from shelfline.sources.product_lines import quarantine_lines
from shelfline.sources.sinks import write_delimited, write_lines, write_routes
from shelfline.sources.tables import catalog_products, catalog_types, landing_lines
from shelfline.streaming.tables import VersionedTable

# Literal headers of the delimited outputs.
SELECT_HEADER = "ProductId, ProductName, Price, InsertedDate"
JOIN_HEADER = "ProductId, ProductName, Price, ProductType"
TOTALS_HEADER = "ProductTypeId, ProductTypeName, Sum"
PRODUCT_HEADER = "ProductId, ProductName, ProductTypeId, Price"

LEDGER = "_ledger"
LEDGER_SCHEMA = "run string, job string, output string, finished_at timestamp"
INPUTS = ("catalog_types", "catalog_products", "landing_lines", "price_records", "vote_exports")

# Main output folder of each job below the output root.
JOB_OUTPUTS = {
    "select_products": "select_products",
    "where_products": "where_products",
    "join_products": "join_products",
    "cogroup_join_products": "group_full_join_products",
    "grouped_type_listing": "grouped_type_listing",
    "total_price_per_type": "total_price_per_type",
    "products_above_mean_price": "products_above_mean_price",
    "lookup_type_names": "lookup_type_names",
    "split_by_price": "partition_products-1",
    "catalog_split_by_price": "catalog_route-1",
    "render_catalog_lines": "catalog_lines",
    "merge_snapshots": "merged_products",
    "catalog_validity_ranges": "catalog_history",
    "current_catalog_listing": "current_catalog",
    "conform_vote_records": "votes",
    "dedupe_price_records": "price_records",
    "validate_product_lines": "quarantine",
    "redelivery_check": "redelivery_check",
    "export_catalog_by_type": "catalog_by_type",
}


def _out(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def run_select_products(spark: SparkSession, folder: str, out: str, run_date: dt.date = catalog.DEFAULT_RUN_DATE,
                        single_file: bool = True) -> None:
    """Stamped product lines as one file, and the invalid lines (with line_id) in quarantine."""
    landing.quarantined_lines(spark, folder).write.mode("overwrite").parquet(_out(out, "quarantine"))
    write_delimited(landing.select_products(spark, folder, run_date), _out(out, "select_products"),
                    SELECT_HEADER, single_file=single_file)


def run_where_products(spark: SparkSession, folder: str, out: str, prefix: str = "rice",
                       single_file: bool = True) -> None:
    write_delimited(landing.where_products(spark, folder, prefix), _out(out, "where_products"),
                    SELECT_HEADER, single_file=single_file)


def run_join_products(spark: SparkSession, folder: str, out: str, single_file: bool = True) -> None:
    write_delimited(landing.join_products(spark, folder), _out(out, "join_products"),
                    JOIN_HEADER, single_file=single_file)


def run_cogroup_join_products(spark: SparkSession, folder: str, out: str, single_file: bool = True) -> None:
    """Four files, one per join kind, each with a header; the inputs are read once for all four."""
    rows = landing.cogroup_join_products(spark, folder)
    kinds = ["inner", "left", "right", "full"]
    write_routes(rows, "join_kind", {k: _out(out, f"group_{k}_join_products") for k in kinds}, JOIN_HEADER,
                 single_file=single_file)


def run_grouped_type_listing(spark: SparkSession, folder: str, out: str, single_file: bool = True) -> None:
    """The lines of all types, one type after the other; they are sorted as rows, so a type may have any number."""
    keys = ["product_type_id", "product_type", "product_id", "line"]
    write_lines(landing.listed_lines(spark, folder).select("line", *keys[:3]), _out(out, "grouped_type_listing"), JOIN_HEADER, single_file=single_file, order=keys)


def run_total_price_per_type(spark: SparkSession, folder: str, out: str, single_file: bool = True) -> None:
    write_delimited(landing.total_price_per_type(spark, folder), _out(out, "total_price_per_type"),
                    TOTALS_HEADER, single_file=single_file)


def run_products_above_mean_price(spark: SparkSession, folder: str, out: str,
                                  single_file: bool = True) -> None:
    write_delimited(landing.products_above_mean_price(spark, folder), _out(out, "products_above_mean_price"),
                    None, single_file=single_file)


def run_lookup_type_names(spark: SparkSession, folder: str, out: str, single_file: bool = True) -> None:
    write_delimited(landing.lookup_type_names(spark, folder), _out(out, "lookup_type_names"),
                    JOIN_HEADER, single_file=single_file)


def run_split_by_price(spark: SparkSession, folder: str, out: str, single_file: bool = True) -> None:
    """partition_products-1 (price above 550) and -2 (the rest), each with a header even if empty."""
    write_routes(landing.split_by_price(spark, folder), "route",
                 {1: _out(out, "partition_products-1"), 2: _out(out, "partition_products-2")}, PRODUCT_HEADER,
                 single_file=single_file)


def run_catalog_split_by_price(spark: SparkSession, folder: str, out: str, single_file: bool = True) -> None:
    write_routes(catalog.catalog_split_by_price(spark, folder), "route",
                 {1: _out(out, "catalog_route-1"), 2: _out(out, "catalog_route-2")}, PRODUCT_HEADER,
                 single_file=single_file)


def run_validate_product_lines(spark: SparkSession, folder: str, out: str) -> None:
    landing.quarantined_lines(spark, folder).write.mode("overwrite").parquet(_out(out, "quarantine"))


def run_export_catalog_by_type(spark: SparkSession, folder: str, out: str) -> None:
    """The catalogue as delimited text, one folder per product type."""
    export_by_type(catalog_products(spark, folder), _out(out, "catalog_by_type"))


def run_render_catalog_lines(spark: SparkSession, folder: str, out: str, single_file: bool = True) -> None:
    write_lines(catalog.render_catalog_lines(spark, folder), _out(out, "catalog_lines"),
               PRODUCT_HEADER, single_file=single_file)


def run_conform_vote_records(spark: SparkSession, folder: str, out: str) -> None:
    votes.conform_vote_records(spark, folder).write.mode("overwrite").parquet(_out(out, "votes"))


def run_dedupe_price_records(spark: SparkSession, folder: str, out: str) -> None:
    price_records.dedupe_price_records(spark, folder).write.mode("overwrite").parquet(_out(out, "price_records"))


def run_merge_snapshots(spark: SparkSession, folder: str, out: str, single_file: bool = True) -> None:
    landing.quarantined_lines(spark, folder).write.mode("overwrite").parquet(_out(out, "quarantine"))
    write_delimited(landing.merge_snapshots(spark, folder), _out(out, "merged_products"), PRODUCT_HEADER,
                    single_file=single_file)


def run_catalog_validity_ranges(spark: SparkSession, folder: str, out: str) -> None:
    landing.catalog_validity_ranges(spark, folder).write.mode("overwrite").parquet(_out(out, "catalog_history"))


def run_current_catalog_listing(spark: SparkSession, folder: str, out: str, single_file: bool = True) -> None:
    write_delimited(landing.current_catalog_listing(spark, folder), _out(out, "current_catalog"),
                    JOIN_HEADER, single_file=single_file)


def run_upsert_catalog(spark: SparkSession, folder: str, out: str, version: str) -> str:
    """Write the upserted catalogue as a new committed version and return its path.

    Readers see a version only once it is committed in the table's log, so the switch from the
    old table to the new one is a single append; a rerun of a committed version is skipped.
    """
    table = VersionedTable(_out(out, "catalog"))
    if table.latest_version(spark) is None or table.latest_version(spark) < int(version):
        # The winners are written once and read back for both the new rows and the anti-join,
        # so the landed lines are parsed a single time.
        winners_path = _out(out, f"catalog_winners/version={int(version)}")
        landing.winning_lines(landing.valid_lines(spark, folder, landing.LINE_ORDER)).write.mode("overwrite").parquet(winners_path)
        upserted = landing.apply_winners(catalog_products(spark, folder), spark.read.parquet(winners_path))
        table.commit(spark, int(version), upserted)
    return f"{table.path}/version={int(version)}"


def run_daily_catalog_refresh(spark: SparkSession, folder: str, out: str, as_of: dt.date) -> str:
    """Bring the dated catalogue table up to ``as_of`` and return the folder of its state then.

    Only that date's files, and others that landed since the last run, are applied, to the state before them. A rerun finds the
    date finished. The date's invalid lines are quarantined next to the table.
    """
    lines = landing_lines(spark, folder)
    quarantine_lines(lines.filter(F.col("snapshot_date") == F.lit(as_of))).write.mode("overwrite").parquet(
        _out(out, f"quarantine_by_date/snapshot_date={as_of.isoformat()}"))
    history = StateHistory(spark, _out(out, "catalog_state"))
    history.refresh(catalog_products(spark, folder).select(*landing.PRODUCT_COLUMNS), lines, since=as_of, until=as_of)
    path = history.folder(as_of)
    if path is None:
        raise ValueError(f"no product file is dated {as_of} or has been before")
    return path


def run_redelivery_check(spark: SparkSession, folder: str, out: str) -> None:
    """The lines that each re-delivery added or removed, with how many, and the report made from the same comparison."""
    compared = _out(out, "redelivery_lines")
    landing.delivery_differences(spark, folder).write.mode("overwrite").parquet(compared)
    differences = spark.read.parquet(compared)
    landing.changed_lines(differences).write.mode("overwrite").parquet(_out(out, "redelivery_changes"))
    landing.redelivery_report(differences).write.mode("overwrite").parquet(_out(out, "redelivery_check"))


def export_by_type(df: DataFrame, path: str, key: str = "product_type_id") -> None:
    """Delimited text with a header, one folder per key value (null gets its own); replaces ``path``.

    Values are written as stored: fields holding the separator, quotes or line breaks are quoted,
    leading and trailing spaces are kept, and null is told apart from the empty string.
    """
    (df.write.mode("overwrite").partitionBy(key)
     .option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", '""').option("quoteAll", False).option("escape", '"')
     .csv(path))


def read_export_by_type(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back an ``export_by_type`` folder with its key restored from the folder names."""
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "").option("emptyValue", "").option("escape", '"')
            .option("mode", "FAILFAST").csv(path))


def ledger_entries(spark: SparkSession, out: str) -> DataFrame | None:
    """The finished-job ledger of an output root, or None before the first entry."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(_out(out, LEDGER))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def _record(spark: SparkSession, out: str, run: str, job: str, output: str) -> None:
    row = [(run, job, output, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    (spark.createDataFrame(row, LEDGER_SCHEMA)
     .coalesce(1).write.mode("append").parquet(_out(out, LEDGER)))


def input_version(spark: SparkSession, folder: str) -> str:
    """A checksum of the input tables' files, their sizes and times: it changes whenever the input does."""
    file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file")
    digest = hashlib.sha1()
    for table in INPUTS:
        files = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").select(file).distinct()
        sums = files.agg(F.count("*"), F.sum(F.xxhash64("file").cast("decimal(38,0)"))).first()
        digest.update(f"{table} {sums[0]} {sums[1]}\n".encode())
    return digest.hexdigest()[:16]


def current_catalog_path(spark: SparkSession, out: str) -> str | None:
    """Path of the newest committed catalogue version, or None."""
    table = VersionedTable(_out(out, "catalog"))
    version = table.latest_version(spark)
    return None if version is None else f"{table.path}/version={version}"


def default_output_root(spark: SparkSession, folder: str, job: str) -> str:
    """Output root below the session's state folder, one per job and input folder."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{state_dir(spark)}/{job}/{tag}"


def catalog_batch_run(spark: SparkSession, folder: str, out: str | None = None,
                      as_of: dt.date = dt.date(2026, 2, 15), version: str | None = None,
                      require_unique_types: bool = False, single_file: bool = True) -> DataFrame:
    """Run every catalogue batch job over ``folder``, writing below ``out``; resumable.

    A run is named by its date, version and input files. Its jobs already recorded in the ledger are
    skipped, so a rerun after a stop continues where it left off and never writes a finished output
    twice; another date or changed input is a new run. Returns this run's ledger: one row per job.
    Text outputs are single files with a literal header (one writer task each); with
    ``single_file=False`` every task writes its own part, each starting with the header.
    """
    out = out or default_output_root(spark, folder, "catalog_batch_run")
    if require_unique_types:
        catalog.require_unique_type_ids(catalog_types(spark, folder))
    run_name = f"{as_of} {version or ''} {input_version(spark, folder)}"
    # Each run's catalogue becomes the newest version, also when input changed for the same date.
    newest = VersionedTable(_out(out, "catalog")).latest_version(spark) or 0
    version = version or str(max(int(as_of.strftime("%Y%m%d")), newest + 1))
    text = {"single_file": single_file}
    jobs = {
        "select_products": lambda: run_select_products(spark, folder, out, **text),
        "where_products": lambda: run_where_products(spark, folder, out, **text),
        "join_products": lambda: run_join_products(spark, folder, out, **text),
        "cogroup_join_products": lambda: run_cogroup_join_products(spark, folder, out, **text),
        "grouped_type_listing": lambda: run_grouped_type_listing(spark, folder, out, **text),
        "total_price_per_type": lambda: run_total_price_per_type(spark, folder, out, **text),
        "products_above_mean_price": lambda: run_products_above_mean_price(spark, folder, out, **text),
        "lookup_type_names": lambda: run_lookup_type_names(spark, folder, out, **text),
        "split_by_price": lambda: run_split_by_price(spark, folder, out, **text),
        "catalog_split_by_price": lambda: run_catalog_split_by_price(spark, folder, out, **text),
        "render_catalog_lines": lambda: run_render_catalog_lines(spark, folder, out, **text),
        "merge_snapshots": lambda: run_merge_snapshots(spark, folder, out, **text),
        "catalog_validity_ranges": lambda: run_catalog_validity_ranges(spark, folder, out),
        "current_catalog_listing": lambda: run_current_catalog_listing(spark, folder, out, **text),
        "validate_product_lines": lambda: run_validate_product_lines(spark, folder, out),
        "redelivery_check": lambda: run_redelivery_check(spark, folder, out),
        "export_catalog_by_type": lambda: run_export_catalog_by_type(spark, folder, out),
        "conform_vote_records": lambda: run_conform_vote_records(spark, folder, out),
        "dedupe_price_records": lambda: run_dedupe_price_records(spark, folder, out),
        "daily_catalog_refresh": lambda: run_daily_catalog_refresh(spark, folder, out, as_of),
        "upsert_catalog": lambda: run_upsert_catalog(spark, folder, out, version),
    }
    entries = ledger_entries(spark, out)
    own = F.col("run") == run_name
    done = {r["job"] for r in entries.filter(own).select("job").distinct().collect()} if entries is not None else set()
    for job, run in jobs.items():
        if job in done:
            continue
        written = run()
        _record(spark, out, run_name, job, written if isinstance(written, str) else _out(out, JOB_OUTPUTS[job]))
    return ledger_entries(spark, out).filter(own).drop("run")


def export_catalog_by_type(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the catalogue one folder per type and return the rows read back from all folders."""
    out = out or default_output_root(spark, folder, "export_catalog_by_type")
    products = catalog_products(spark, folder)
    path = _out(out, "catalog_by_type")
    export_by_type(products, path)
    schema = "product_id bigint, product_name string, price int, product_type_id int"
    back = read_export_by_type(spark, path, schema)
    return back.select(*products.columns)
