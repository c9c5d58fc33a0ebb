"""Queries over schemaless price records (``price_records``).

Each payload is parsed once into a VARIANT and the typed fields are read from it by a one-row generator,
below which no later filter can move and parse again. A record may be
delivered more than once; copies share a ``record_id`` and are equal, so deduplication is a hash
``distinct`` over the small parsed columns rather than over the raw payload text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.json import json_integer, json_number, json_string, parse_json
from shelfline.functions.time import hours_between, parse_iso_utc, utc_date
from shelfline.operators import joins
from shelfline.operators.aggregates import subtotals
from shelfline.operators.intervals import as_of_join, interval_join
from shelfline.operators.rows import drop_incomplete
from shelfline.plans.landing import DELIVERY_ORDER, lines_per_date, price_changes_by_date, valid_lines
from shelfline.sources.tables import catalog_products, catalog_types, price_records

LATE_AFTER_HOURS = 24.0


def parse_price_records(records: DataFrame, fields: list[str]) -> DataFrame:
    """record_id, received_at and the requested typed payload fields.

    ``user_id``: "UserID" when a JSON string, kept exactly; ``price``: "Price" when a JSON number,
    as double; ``product_id``: "ProductId" when a JSON integer; ``event_time``: "EventTime" when
    text of the form yyyy-MM-ddTHH:mm:ssZ; ``channel``: "Channel" when a JSON string. Anything else is null.
    """
    v = F.col("__json")
    exprs = {
        "user_id": json_string(v, "UserID"),
        "price": json_number(v, "Price"),
        "product_id": json_integer(v, "ProductId"),
        "event_time": parse_iso_utc(json_string(v, "EventTime")),
        "channel": json_string(v, "Channel"),
    }
    parsed = records.select("record_id", "received_at", parse_json("payload").alias("__json"))
    return parsed.select("record_id", "received_at", F.inline(F.array(F.struct(*[exprs[f].alias(f) for f in fields]))))


def distinct_records(spark: SparkSession, folder: str, fields: list[str]) -> DataFrame:
    """One parsed row per record_id (copies of a record are equal)."""
    return parse_price_records(price_records(spark, folder), fields).distinct()


def dedupe_price_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record_id with its received_at and payload."""
    return price_records(spark, folder).select("record_id", "received_at", "payload").distinct()


def extract_user_prices(spark: SparkSession, folder: str) -> DataFrame:
    """(user_id, price) of every record holding both, repeats kept."""
    parsed = parse_price_records(price_records(spark, folder), ["user_id", "price"])
    return drop_incomplete(parsed, "user_id", "price").select("user_id", "price")


def user_price_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: priced records (each record once), their total and mean price."""
    priced = distinct_records(spark, folder, ["user_id", "price"]).filter(
        F.col("user_id").isNotNull() & F.col("price").isNotNull())
    return (priced.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("total_price"))
            .withColumn("mean_price", F.col("total_price") / F.col("n")))


def user_prices_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Paid prices per product type: records joined to the catalogue's (product, type) pairs."""
    paid = distinct_records(spark, folder, ["product_id", "price"]).filter(
        F.col("product_id").isNotNull() & F.col("price").isNotNull())
    pairs = (catalog_products(spark, folder).select("product_id", "product_type_id")
             .filter(F.col("product_id").isNotNull() & F.col("product_type_id").isNotNull()).distinct())
    per_type = (paid.join(pairs, "product_id", "inner")
                .groupBy("product_type_id")
                .agg(F.count(F.lit(1)).alias("records"), F.sum("price").alias("total_paid")))
    labels = catalog_types(spark, folder).groupBy("product_type_id").agg(F.min("product_type").alias("product_type"))
    return (per_type.join(joins.maybe_broadcast(labels), "product_type_id", "left")
            .select("product_type_id", "product_type", "records", "total_paid"))


def late_price_records(spark: SparkSession, folder: str, hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Records received more than ``hours`` after their event time, with the lag in hours."""
    timed = distinct_records(spark, folder, ["event_time"]).filter(F.col("event_time").isNotNull())
    lag = hours_between(F.col("received_at"), F.col("event_time"))
    return (timed.withColumn("lag_hours", lag).filter(F.col("lag_hours") > F.lit(hours))
            .select("record_id", "event_time", "received_at", "lag_hours"))


def price_records_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of arrival: distinct records, distinct users and total price."""
    recs = distinct_records(spark, folder, ["user_id", "price"]).withColumn("day", utc_date(F.col("received_at")))
    return recs.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("user_id").alias("users"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("total_price"))


def collect_user_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's prices (one per distinct record) as one ascending list."""
    priced = distinct_records(spark, folder, ["user_id", "price"]).filter(
        F.col("user_id").isNotNull() & F.col("price").isNotNull())
    return priced.groupBy("user_id").agg(F.sort_array(F.collect_list("price")).alias("prices"))


def join_prices_to_products(spark: SparkSession, folder: str) -> DataFrame:
    """Records joined to catalogue rows on ProductId = product_id; repeats on both sides multiply."""
    recs = (parse_price_records(price_records(spark, folder), ["product_id", "price"])
            .filter(F.col("product_id").isNotNull())
            .select("record_id", F.col("product_id").alias("record_product_id"), F.col("price").alias("paid_price")))
    products = catalog_products(spark, folder).select("product_id", "product_name", F.col("price").alias("list_price"))
    return joins.join_on_fields(recs, products, "record_product_id", "product_id").select(
        "record_id", "product_id", "product_name", "list_price", "paid_price")


def paid_vs_list_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's price beside the list price in force on its event date (null before the first).

    The price in force is looked up once for each product and day with records, so neither a much-sold product
    nor a long history meets in one task.
    """
    paid = distinct_records(spark, folder, ["product_id", "price", "event_time"]).dropna(subset=["product_id", "price", "event_time"]).select(
        "record_id", "product_id", utc_date(F.col("event_time")).alias("event_date"), F.col("price").alias("paid_price"))
    listed = lines_per_date(valid_lines(spark, folder, DELIVERY_ORDER), DELIVERY_ORDER).select("product_id", F.col("price").alias("list_price"), F.col("snapshot_date").alias("list_date"))
    in_force = as_of_join(paid.select("product_id", "event_date").distinct(), listed, "product_id", "event_date", "list_date")
    return paid.join(in_force, ["product_id", "event_date"]).select("record_id", "product_id", "event_date", "paid_price", "list_price", "list_date")


def paid_price_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Priced records by day, product type and sales channel, with every subtotal and the grand total.

    Records are summed per user first; distinct users are then counted over those fewer rows.
    """
    priced = distinct_records(spark, folder, ["user_id", "price", "product_id", "event_time", "channel"]).filter(F.col("price").isNotNull())
    per_user = priced.groupBy("product_id", utc_date(F.col("event_time")).alias("day"), "channel", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("total"))
    types = catalog_products(spark, folder).groupBy(F.col("product_id").alias("sold")).agg(F.min("product_type_id").alias("product_type_id"))
    typed = per_user.filter(F.col("product_id").isNotNull()).join(types, F.col("product_id") == F.col("sold"), "left").drop("sold")
    every = typed.unionByName(per_user.filter(F.col("product_id").isNull()), allowMissingColumns=True)
    dimensions = ["day", "product_type_id", "channel"]
    return subtotals(every, dimensions, F.sum("n").alias("records"), F.count_distinct("user_id").alias("users"), F.sum("total").alias("total_price")).select(
        "grouped_by", *dimensions, "records", "users", "total_price")


def price_change_response(spark: SparkSession, folder: str, days: int = 28) -> DataFrame:
    """For each list price change, the product's records in the ``days`` before it and from it on.

    Records are counted per product and day first, so a change meets at most one row for each day in its reach.
    """
    timed = distinct_records(spark, folder, ["product_id", "event_time"]).dropna(subset=["product_id", "event_time"])
    daily = timed.groupBy("product_id", utc_date(F.col("event_time")).alias("day")).agg(F.count(F.lit(1)).alias("records"))
    changes = price_changes_by_date(spark, folder)
    reach = changes.select("product_id", "change_date", F.date_sub("change_date", days).alias("from"), F.date_add("change_date", days - 1).alias("to"))
    near = interval_join(daily, reach, "product_id", "day", "from", "to", width=2 * days)
    earlier = F.col("day") < F.col("change_date")
    counts = near.groupBy("product_id", "change_date").agg(
        F.sum(F.when(earlier, F.col("records"))).alias("records_before"), F.sum(F.when(~earlier, F.col("records"))).alias("records_after"))
    return changes.join(counts, ["product_id", "change_date"], "left").fillna(0, ["records_before", "records_after"])


def approx_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct user ids over all records."""
    users = parse_price_records(price_records(spark, folder), ["user_id"])
    return users.agg(F.approx_count_distinct("user_id", 0.01).cast("double").alias("approx_users"))


def approx_heavy_users(spark: SparkSession, folder: str, min_share: float = 0.02) -> DataFrame:
    """Users holding at least ``min_share`` of all distinct records, with their record counts.

    Counts are exact: a grouped count aggregates map-side, so a user with a large share costs one
    partial row per task. The total is a scalar subquery; nothing is collected to the driver.
    """
    recs = distinct_records(spark, folder, ["user_id"])
    total = recs.agg(F.count(F.lit(1))).scalar()
    per_user = (recs.filter(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("est_records")))
    return per_user.filter(F.col("est_records") >= F.lit(min_share) * total)
