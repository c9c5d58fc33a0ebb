"""Queries over landed product snapshot lines (``landing_lines``).

Every query starts from the same parse (``shelfline.sources.product_lines``), computed once per
line inside the Parquet scan stage. Types are joined by broadcasting the checked, small type
table; the lines are never shuffled for a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.functions.text import exceeds, field, parse_decimal_number, starts_with_ignore_case, trim_control
from shelfline.functions.time import utc_date
from shelfline.operators import aggregates as agg
from shelfline.operators import joins, rows
from shelfline.operators.ordered import changes_in_order
from shelfline.operators.snapshots import latest_per_key, tag_source, union_all
from shelfline.plans.catalog import DEFAULT_RUN_DATE, KEY, SPLIT_PRICE
from shelfline.sources.product_lines import (
    classify_lines, is_data_line, parse_lines_lenient, product_lines, quarantine_lines, repair_lines,
)
from shelfline.sources.tables import catalog_products, catalog_types, landing_lines, written_once

PRODUCT_COLUMNS = ["product_id", "product_name", "product_type_id", "price"]
VALUE_COLUMNS = ["product_name", "product_type_id", "price"]
# Order of a product's lines: newest snapshot date, then greatest file name, then line number.
LINE_ORDER = ["snapshot_date", "file_name", "line_no"]
# With the line id, which alone tells deliveries of one file apart.
DELIVERY_ORDER = [*LINE_ORDER, "line_id"]


def valid_lines(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """Valid product lines of all landed files, every delivery included."""
    return product_lines(landing_lines(spark, folder), keep)


def trimmed_types(spark: SparkSession, folder: str) -> DataFrame:
    """The type table with labels trimmed of characters up to U+0020."""
    return catalog_types(spark, folder).select(KEY, trim_control("product_type").alias("product_type"))


def _stamp(df: DataFrame, run_date: dt.date) -> DataFrame:
    return rows.derive_columns(df.select("product_id", "product_name", "price"), "product_name", "inserted_date", run_date)


def select_products(spark: SparkSession, folder: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Every valid line: id, upper-cased name, price and the run date as yyyyMMdd."""
    return _stamp(valid_lines(spark, folder, []), run_date)


def where_products(spark: SparkSession, folder: str, prefix: str = "rice",
                   run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """As ``select_products``, for names starting with ``prefix`` in any case."""
    lines = valid_lines(spark, folder, []).filter(starts_with_ignore_case("product_name", prefix))
    return _stamp(lines, run_date)


def join_products(spark: SparkSession, folder: str) -> DataFrame:
    """Types RIGHT JOIN lines: every line with its type label, null for an unknown type."""
    out = joins.dimension_join(trimmed_types(spark, folder), valid_lines(spark, folder, []), KEY, "right")
    return out.select("product_id", "product_name", "price", "product_type")


def cogroup_join_products(spark: SparkSession, folder: str) -> DataFrame:
    """Inner, left, right and full join rows of types and lines, from one reading of the lines.

    Lines joined to their types are written once; the four kinds, and the types that no line has, come from there.
    """
    types = trimmed_types(spark, folder).withColumn("__type_seen", F.lit(True))
    lines = valid_lines(spark, folder, []).select(KEY, "product_id", "product_name", "price", F.lit(True).alias("__line_seen"))
    joined = written_once(joins.dimension_join(types, lines, KEY, "right"), "typed-lines")
    empty = types.join(joined.select(KEY).distinct(), KEY, "left_anti")
    full = joined.unionByName(empty, allowMissingColumns=True)
    kinds = joins.join_kinds_from_full(full, F.col("__type_seen").isNotNull(), F.col("__line_seen").isNotNull())
    return kinds.select("join_kind", "product_id", "product_name", "price", "product_type")


def listed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of a known type as text 'id,name,price,type', with its type row and product id."""
    pairs = joins.dimension_join(trimmed_types(spark, folder), valid_lines(spark, folder, []), KEY, "inner")
    line = F.concat_ws(",", F.col("product_id").cast("string"), "product_name", F.col("price").cast("string"), "product_type")
    return pairs.select(KEY, "product_type", "product_id", line.alias("line"))


def grouped_type_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Per matched type row, its lines sorted by id then text, one block."""
    grouped = listed_lines(spark, folder).groupBy(KEY, "product_type").agg(F.sort_array(F.collect_list(F.struct("product_id", "line"))).alias("__lines"))
    return grouped.select(KEY, "product_type",
                          F.array_join(F.transform("__lines", lambda s: s["line"]), "\n").alias("block"))


def total_price_per_type(spark: SparkSession, folder: str) -> DataFrame:
    """Total line price per type row, 0.0 when none; lines of unknown type left out."""
    out = agg.total_per_dimension(trimmed_types(spark, folder), valid_lines(spark, folder, []),
                                  KEY, "price", "total_price")
    return out.select(KEY, "product_type", "total_price")


def products_above_mean_price(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines priced at or above the mean price of all valid lines."""
    return agg.filter_vs_global(valid_lines(spark, folder, []), "price", ">=")


def lookup_type_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each line with its type label from a broadcast lookup; unknown types dropped."""
    out = joins.lookup_join(valid_lines(spark, folder, []), trimmed_types(spark, folder), KEY)
    return out.select("product_id", "product_name", "price", "product_type")


def raw_product_fields(lines: DataFrame, threshold: int = SPLIT_PRICE) -> DataFrame:
    """Data lines as four untrimmed text fields plus a price route; lines without a number in
    field 4 (or with fewer than four fields) are left out."""
    parts = F.split(F.col("value"), ",")
    number = trim_control(field(parts, 4))
    price = parse_decimal_number(number)
    above = exceeds(number, threshold)
    return (lines.filter(is_data_line("value"))
            .select(*[field(parts, i + 1).alias(n) for i, n in enumerate(PRODUCT_COLUMNS)],
                    price.alias("__price"), above.alias("__above"), F.size(parts).alias("__n"))
            .filter((F.col("__n") >= 4) & F.col("__price").isNotNull())
            .select(*PRODUCT_COLUMNS,
                    F.when(F.col("__above"), F.lit(1)).otherwise(F.lit(2)).alias("route")))


def split_by_price(spark: SparkSession, folder: str, threshold: int = SPLIT_PRICE) -> DataFrame:
    """Every data line as raw text fields with route 1 (price above 550) or 2."""
    return raw_product_fields(landing_lines(spark, folder), threshold)


def union_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines of every file and delivery, each tagged with its file name."""
    lines = valid_lines(spark, folder, ["file_name"])
    return tag_source(lines, F.col("file_name")).select(*PRODUCT_COLUMNS, "source")


def union_all_catalog_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The typed catalogue (source 'catalog') stacked with every valid line (source file name)."""
    catalog = tag_source(catalog_products(spark, folder).select(*PRODUCT_COLUMNS), "catalog")
    return union_all([catalog, union_snapshots(spark, folder)])


def validate_product_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line's status: blank, header, short, bad_id, bad_type, bad_price or valid."""
    return classify_lines(landing_lines(spark, folder), ["line_id"]).select("line_id", "status")


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines that fail to parse, with line_id, file_name, line_no, value and status."""
    return quarantine_lines(landing_lines(spark, folder))


def repair_quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines whose only fault is a comma inside the product name, as product rows.

    Lines beyond repair give no row here and stay in ``quarantined_lines``.
    """
    return repair_lines(quarantined_lines(spark, folder)).select("line_id", "file_name", *PRODUCT_COLUMNS)


def line_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per file and status, every delivery counted."""
    statuses = classify_lines(landing_lines(spark, folder), ["file_name"])
    return statuses.groupBy("file_name", "status").agg(F.count(F.lit(1)).alias("lines"))


def load_products_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line typed leniently: a missing or malformed field becomes null."""
    return parse_lines_lenient(landing_lines(spark, folder), ["line_id", "file_name"])


def merged_lines(lines: DataFrame, order: list[str] = LINE_ORDER) -> DataFrame:
    """One winning line per product: latest snapshot date, then file name, then line number."""
    return latest_per_key(lines, "product_id", order, VALUE_COLUMNS)


def merge_snapshots(spark: SparkSession, folder: str, on_missing: str = "keep") -> DataFrame:
    """All snapshot files merged to one row per product, the newest file winning.

    ``on_missing`` decides what happens to a product absent from the newest snapshot date:
    ``keep`` it with its last line (an upsert, the default), ``drop`` it (the newest snapshot is
    the whole catalogue), or fail the job with ``error``.
    """
    if on_missing not in ("keep", "drop", "error"):
        raise ValueError(f"on_missing must be keep, drop or error, not {on_missing!r}")
    merged = merged_lines(valid_lines(spark, folder, LINE_ORDER))
    if on_missing == "keep":
        return merged.select(*PRODUCT_COLUMNS)
    newest = merged.agg(F.max("snapshot_date")).scalar()
    if on_missing == "drop":
        return merged.filter(F.col("snapshot_date") == newest).select(*PRODUCT_COLUMNS)
    missing = F.col("snapshot_date") < newest
    # A filter, so the check runs on every row (an unused column would be pruned away).
    checked = F.when(missing, F.raise_error(F.concat(F.lit("product missing from the newest snapshot: "),
                                                       F.col("product_id").cast("string")))).otherwise(F.lit(True))
    return merged.filter(checked).select(*PRODUCT_COLUMNS)


def winning_lines(lines: DataFrame, order: list[str] = LINE_ORDER) -> DataFrame:
    """One winning line per product as a catalogue row, with its date as ``source_date``."""
    return merged_lines(lines, order).select(*PRODUCT_COLUMNS, F.col("snapshot_date").alias("source_date"))


def apply_winners(catalog: DataFrame, winners: DataFrame) -> DataFrame:
    """The winners, plus the distinct catalogue rows of every product without one.

    One full join reads either side once; a winner met by several catalogue rows collapses again.
    """
    columns = [*PRODUCT_COLUMNS[1:], "source_date"]
    won = winners.select("product_id", F.struct(*columns).alias("won"))
    kept = catalog.select("product_id", F.struct(*VALUE_COLUMNS, F.lit(None).cast("date").alias("source_date")).alias("kept"))
    return kept.join(won, "product_id", "full").select("product_id", F.coalesce("won", "kept").alias("row")).distinct().select(
        "product_id", *[F.col(f"row.{c}").alias(c) for c in columns])


def upsert_lines_into(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Apply product lines to a catalogue: a product with a line takes its winning line (with
    ``source_date``); every other product keeps its distinct catalogue rows (``source_date`` null)."""
    return apply_winners(catalog, winning_lines(lines))


def upsert_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue with every snapshot file applied, newest line winning."""
    return upsert_lines_into(catalog_products(spark, folder), valid_lines(spark, folder, LINE_ORDER))


def catalog_as_of(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    """The catalogue with the files dated on or before ``as_of`` applied; later files ignored."""
    lines = valid_lines(spark, folder, LINE_ORDER).filter(F.col("snapshot_date") <= F.lit(as_of))
    return upsert_lines_into(catalog_products(spark, folder), lines)


def daily_catalog_refresh(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2026, 2, 15)) -> DataFrame:
    """The catalogue state as of one snapshot date (2026-02-15 unless given)."""
    return catalog_as_of(spark, folder, as_of)


def lines_per_date(lines: DataFrame, order: list[str] = LINE_ORDER) -> DataFrame:
    """A product's line for each date it appears: greatest file name, then line number."""
    return latest_per_key(lines, ["product_id", "snapshot_date"], order[1:], VALUE_COLUMNS)


def snapshot_diff(spark: SparkSession, folder: str, old: dt.date = dt.date(2026, 1, 1),
                  new: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """Per product in either snapshot: added, removed, changed or same, with both prices."""
    lines = valid_lines(spark, folder, LINE_ORDER).filter(F.col("snapshot_date").isin(old, new))

    def winner(day: dt.date):
        return F.max_by(F.struct(*VALUE_COLUMNS), F.when(F.col("snapshot_date") == F.lit(day), F.struct("file_name", "line_no")))

    both = lines.groupBy("product_id").agg(winner(old).alias("old"), winner(new).alias("new"))
    status = (F.when(F.col("old").isNull(), F.lit("added"))
              .when(F.col("new").isNull(), F.lit("removed"))
              .when(F.col("old") != F.col("new"), F.lit("changed")).otherwise(F.lit("same")))
    return both.select("product_id", status.alias("status"),
                       F.col("old.price").alias("old_price"), F.col("new.price").alias("new_price"))


def price_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every line whose price differs from the product's previous line (date, file, line order).

    Exact copies of a re-delivered file make no change. Lines are compared file by file, so a product
    with a huge share of all lines is still spread over many tasks.
    """
    changes = changes_in_order(valid_lines(spark, folder, LINE_ORDER), "product_id", LINE_ORDER[:2], LINE_ORDER[2:], "price")
    return changes.select("product_id", "snapshot_date", F.col("old").alias("old_price"), F.col("new").alias("new_price"))


def catalog_validity_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each product: runs of equal (name, type, price) over its appearance dates.

    A version starts on a date whose values differ from the product's previous appearance; it
    is valid until the next version starts. The lines are first reduced to one per product and
    date, so a product's window holds no more rows than there are dates.
    """
    per_date = lines_per_date(valid_lines(spark, folder, LINE_ORDER)).select(
        "product_id", F.struct(*VALUE_COLUMNS).alias("values"), F.col("snapshot_date").alias("valid_from"))
    dates = Window.partitionBy("product_id").orderBy("valid_from")
    starts = per_date.withColumn("before", F.lag("values").over(dates)).filter(~F.col("before").eqNullSafe(F.col("values")))
    return starts.select("product_id", *[F.col(f"values.{c}").alias(c) for c in VALUE_COLUMNS], "valid_from",
                         F.lead("valid_from").over(dates).alias("valid_to"))


def price_history_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's (date, price) pairs, one per date it appears, sorted by date."""
    per_date = lines_per_date(valid_lines(spark, folder, LINE_ORDER))
    return agg.group_collect(per_date, "product_id", F.struct("snapshot_date", "price"), "history")


def merged_total_per_type(spark: SparkSession, folder: str) -> DataFrame:
    """Total price per type row over the merged current catalogue, 0.0 when none."""
    merged = merged_lines(valid_lines(spark, folder, LINE_ORDER))
    out = agg.total_per_dimension(trimmed_types(spark, folder), merged, KEY, "price", "total_price")
    return out.select(KEY, "product_type", "total_price")


def current_catalog_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The merged current catalogue with type labels, keeping products of unknown type."""
    merged = merged_lines(valid_lines(spark, folder, LINE_ORDER))
    out = joins.dimension_join(trimmed_types(spark, folder), merged, KEY, "right")
    return out.select("product_id", "product_name", "price", "product_type")


def file_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: deliveries, first and last landing, lines of the first delivery and lag."""
    per_delivery = (landing_lines(spark, folder)
                    .groupBy("file_name", "loaded_at")
                    .agg(F.min("snapshot_date").alias("snapshot_date"), F.count(F.lit(1)).alias("lines")))
    per_file = per_delivery.groupBy("file_name").agg(
        F.min("snapshot_date").alias("snapshot_date"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by("lines", "loaded_at").alias("lines"))
    return per_file.withColumn(
        "lag_days", F.datediff(utc_date(F.col("first_loaded_at")), F.col("snapshot_date")).cast("int"))


def approx_distinct_products_per_type(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct products per type id over all valid lines."""
    return agg.approx_distinct_per_key(valid_lines(spark, folder, []), KEY, "product_id", 0.01, "approx_products")


def catalog_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per product in the catalogue or the files: catalog_only, files_only, same or differs.

    Equal catalogue rows are counted first; one full join then sets the rest beside the winning
    line of their product.
    """
    merged = merged_lines(valid_lines(spark, folder, LINE_ORDER)).select(
        "product_id", *[F.col(c).alias(f"m_{c}") for c in VALUE_COLUMNS], F.lit(True).alias("in_files"))
    catalog = catalog_products(spark, folder).groupBy(*PRODUCT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    equal = F.coalesce((F.col("product_name") == F.col("m_product_name"))
                       & (F.col("product_type_id") == F.col("m_product_type_id"))
                       & (F.col("price") == F.col("m_price")), F.lit(False))
    products = (catalog.join(merged, "product_id", "full").groupBy("product_id")
                .agg(F.coalesce(F.sum("copies"), F.lit(0).cast("bigint")).alias("catalog_rows"), F.max(equal).alias("any_equal"),
                     F.max("in_files").alias("in_files"), F.max("m_price").alias("file_price")))
    status = (F.when(F.col("in_files").isNull(), F.lit("catalog_only"))
              .when(F.col("catalog_rows") == 0, F.lit("files_only"))
              .when(F.col("any_equal"), F.lit("same")).otherwise(F.lit("differs")))
    return products.select("product_id", status.alias("status"), "catalog_rows", "file_price")


def new_products_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Products first seen on each snapshot date."""
    first = valid_lines(spark, folder, ["snapshot_date"]).groupBy("product_id").agg(
        F.min("snapshot_date").alias("snapshot_date"))
    return first.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("new_products"))


def type_mix_per_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot date and type id: valid lines and their total price."""
    return (valid_lines(spark, folder, ["snapshot_date"])
            .groupBy("snapshot_date", KEY)
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("price").cast("bigint")).alias("total_price")))


def price_changes_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Dates on which a product's list price differs from that on its date before: product_id, change_date, old_price, new_price."""
    dates = Window.partitionBy("product_id").orderBy("snapshot_date")
    priced = lines_per_date(valid_lines(spark, folder, DELIVERY_ORDER), DELIVERY_ORDER).withColumn("old_price", F.lag("price").over(dates))
    return priced.filter(F.col("old_price") != F.col("price")).select("product_id", F.col("snapshot_date").alias("change_date"), "old_price", F.col("price").alias("new_price"))


def delivery_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Each different line of a re-delivered file: how often this delivery and the one before hold it.

    Returns file_name, loaded_at, previous_loaded_at, value, lines_now and lines_before. Each delivery's counted
    lines speak for itself and, as the earlier side, for the next one, so no delivery is joined to another.
    """
    lines = landing_lines(spark, folder)
    files = Window.partitionBy("file_name").orderBy("loaded_at")
    deliveries = lines.select("file_name", "loaded_at").distinct().select(
        "file_name", "loaded_at", F.lag("loaded_at").over(files).alias("previous"), F.lead("loaded_at").over(files).alias("next"))
    repeated = deliveries.filter(F.col("previous").isNotNull() | F.col("next").isNotNull())
    counted = lines.join(joins.maybe_broadcast(repeated), ["file_name", "loaded_at"]).groupBy("file_name", "loaded_at", "previous", "next", "value").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(F.col("loaded_at").alias("delivery"), F.col("previous").alias("before"), F.col("n").alias("now"), none.alias("then")),
        F.struct(F.col("next").alias("delivery"), F.col("loaded_at").alias("before"), none.alias("now"), F.col("n").alias("then")))
    both = counted.select("file_name", "value", F.inline(sides)).filter(F.col("delivery").isNotNull() & F.col("before").isNotNull())
    return both.groupBy("file_name", F.col("delivery").alias("loaded_at"), F.col("before").alias("previous_loaded_at"), "value").agg(
        F.sum("now").alias("lines_now"), F.sum("then").alias("lines_before"))


def changed_lines(differences: DataFrame) -> DataFrame:
    """The lines that one of two deliveries lacks: surplus is how many more the later one has, below zero if fewer."""
    surplus = F.col("lines_now") - F.col("lines_before")
    return differences.filter(surplus != 0).select("file_name", "loaded_at", "value", surplus.alias("surplus"))


def redelivery_report(differences: DataFrame) -> DataFrame:
    """Per re-delivered file and delivery: lines kept, added and removed since the delivery before."""
    now, then = F.col("lines_now"), F.col("lines_before")
    return differences.groupBy("file_name", "loaded_at", "previous_loaded_at").agg(
        F.sum(F.least(now, then)).alias("lines_kept"), F.sum(F.greatest(now - then, F.lit(0))).alias("lines_added"), F.sum(F.greatest(then - now, F.lit(0))).alias("lines_removed"))


def redelivery_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery of a file but its first, compared with the one before it as bags of lines."""
    return redelivery_report(delivery_differences(spark, folder))


def restated_catalog_value(spark: SparkSession, folder: str, published_after_days: int = 2) -> DataFrame:
    """Per snapshot date and type: products and total price as first published, and with all files that came later.

    A line enters a state on a date: its snapshot date, or for the published state the first date whose publication,
    ``published_after_days`` later, it was in time for. On each such date a product's winning line adds to its type
    and the one it replaces is taken off. Running sums of these changes give the states, so no state is ever
    written out, and after the first grouping a product has one row for each date it changes.
    """
    lines = valid_lines(spark, folder, [*DELIVERY_ORDER, "loaded_at"])
    in_time = F.greatest("snapshot_date", F.date_add(utc_date(F.col("loaded_at")), 1 - published_after_days))
    entries = F.array(F.struct(F.lit("published").alias("state"), in_time.alias("day")), F.struct(F.lit("restated").alias("state"), F.col("snapshot_date").alias("day")))
    line = F.struct(*DELIVERY_ORDER, KEY, "price")
    best = lines.select("product_id", line.alias("line"), F.inline(entries)).groupBy("state", "product_id", "day").agg(F.max("line").alias("line"))
    dates = Window.partitionBy("state", "product_id").orderBy("day")
    winners = best.withColumn("line", F.max("line").over(dates)).withColumn("replaced", F.lag("line").over(dates))
    changes = F.array(F.struct(F.col(f"line.{KEY}").alias(KEY), F.lit(1).alias("n"), F.col("line.price").cast("bigint").alias("price")),
                      F.struct(F.col(f"replaced.{KEY}").alias(KEY), F.lit(-1).alias("n"), (-F.col("replaced.price").cast("bigint")).alias("price")))
    moves = winners.select("state", "day", F.inline(changes)).filter(F.col(KEY).isNotNull())
    sums = [F.coalesce(F.sum(F.when(F.col("state") == state, F.col(value))), F.lit(0)).alias(f"{state}_{name}")
            for state in ("published", "restated") for name, value in (("products", "n"), ("total", "price"))]
    per_day = moves.groupBy("day", KEY).agg(*sums).withColumn("is_state", F.lit(False))
    names = [c for c in per_day.columns if c not in ("day", KEY, "is_state")]
    # Every state date gets a row for each type, which adds nothing and reads the running sums.
    state_dates = landing_lines(spark, folder).agg(F.collect_set("snapshot_date")).scalar()
    readers = per_day.select(KEY).distinct().select(F.explode(state_dates).alias("day"), KEY, *[F.lit(0).cast("bigint").alias(c) for c in names], F.lit(True).alias("is_state"))
    so_far = Window.partitionBy(KEY).orderBy("day", "is_state").rowsBetween(Window.unboundedPreceding, 0)
    totals = per_day.unionByName(readers).select(F.col("day").alias("state_date"), KEY, *[F.sum(c).over(so_far).alias(c) for c in names], "is_state")
    return totals.filter(F.col("is_state") & ((F.col("published_products") > 0) | (F.col("restated_products") > 0))).drop("is_state")
