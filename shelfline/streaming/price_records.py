"""Streaming totals per user, and per hour and sales channel, from arriving price records.

Copies of a record share its ``record_id``. By default every id ever seen stays in the state store, on
disk, so a record counts once however late it arrives. A ``dedupe_delay`` bounds that state; give one
only where no record arrives later than that after newer ones, since such records are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.plans.price_records import parse_price_records
from shelfline.streaming.tables import KeyedTable

RECORD_SCHEMA = "record_id bigint, received_at timestamp, payload string"
HOURLY_SCHEMA = "hour timestamp, channel string, records bigint, total_price double"
TOTALS_SCHEMA = "user_id string, n bigint, total_price double, mean_price double"


def price_record_stream(spark: SparkSession, records_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Price records as a stream over a folder of Parquet files."""
    return spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(records_dir)


def user_totals_stream(stream: DataFrame, target_path: str, checkpoint: str, dedupe_delay: str | None = None,
                       available_now: bool = True):
    """Maintain (user_id, n, total_price, mean_price) in a keyed table, upserted per batch.

    The aggregation state holds each user's running totals; a batch emits the users it changed
    with their full totals, which replace those users' rows.
    """
    target = KeyedTable(target_path, "user_id")
    keys = ["record_id", "received_at"] if dedupe_delay else ["record_id"]
    stream = stream.withWatermark("received_at", dedupe_delay) if dedupe_delay else stream
    priced = (parse_price_records(stream, ["user_id", "price"])
              .dropDuplicates(keys)
              .filter(F.col("user_id").isNotNull() & F.col("price").isNotNull()))
    totals = priced.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("total_price"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("user_id", "n", "total_price", (F.col("total_price") / F.col("n")).alias("mean_price"))
        target.upsert(batch.sparkSession, batch_id, rows)

    writer = (totals.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_user_totals(spark: SparkSession, target_path: str) -> DataFrame:
    return KeyedTable(target_path, "user_id").read(spark, TOTALS_SCHEMA)


def hourly_channel_stream(stream: DataFrame, target_path: str, checkpoint: str, available_now: bool = True):
    """Maintain records and total price per UTC hour of the event and channel, upserted per batch.

    A record counts in its event's hour however late it arrives, and once however often.
    """
    target = KeyedTable(target_path, ["hour", "channel"])
    records = parse_price_records(stream, ["event_time", "channel", "price"]).dropDuplicates(["record_id"]).filter(F.col("event_time").isNotNull())
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600)
    totals = records.groupBy(hour.alias("hour"), "channel").agg(
        F.count(F.lit(1)).alias("records"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("total_price"))
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: target.upsert(batch.sparkSession, batch_id, batch)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_hourly_channels(spark: SparkSession, target_path: str) -> DataFrame:
    return KeyedTable(target_path, ["hour", "channel"]).read(spark, HOURLY_SCHEMA)
