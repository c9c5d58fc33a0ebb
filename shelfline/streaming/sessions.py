"""User sessions from arriving price records, by event time.

A user's sessions are kept in the state store. A record, however late, extends a session, starts one or joins two; what
changed goes to a keyed table, where a session that became part of another is marked as gone. The sessions are the
same however the records are cut into batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from shelfline.plans.price_records import parse_price_records
from shelfline.session import rocksdb_state
from shelfline.streaming.tables import KeyedTable

SESSION_SCHEMA = "user_id string, session_start timestamp, session_end timestamp, records bigint, total_price double"

Session = tuple[int, int, int, float]  # first and last second, records, total price


def merge_sessions(sessions: list[Session], gap: int) -> list[Session]:
    """Join sessions that begin at most ``gap`` seconds after the end of another."""
    out: list[Session] = []
    for first, last, records, total in sorted(sessions):
        if out and first - out[-1][1] <= gap:
            start, end, n, before = out[-1]
            out[-1] = (start, max(end, last), n + records, before + total)
        else:
            out.append((first, last, records, total))
    return out


class SessionProcessor(StatefulProcessor):
    """Holds one list of sessions per user, of a few bytes each; their number is bound by time, not by records."""

    def __init__(self, gap: int):
        self.gap = gap

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.sessions = handle.getValueState("sessions", "first array<bigint>, last array<bigint>, records array<bigint>, total array<double>")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        before = list(zip(*self.sessions.get(), strict=True)) if self.sessions.exists() else []
        new: list[Session] = []
        for row in rows:
            new.append((row.at, row.at, 1, row.price or 0.0))
            if len(new) >= 10_000:  # a user's records in one batch may be many
                new = merge_sessions(new, self.gap)
        after = merge_sessions(before + new, self.gap)
        self.sessions.update(tuple(map(list, zip(*after, strict=True))))
        for first, last, records, total in sorted(set(after) - set(before)):
            yield Row(user_id=key[0], first=first, last=last, records=records, total=total)
        for first in sorted({s[0] for s in before} - {s[0] for s in after}):
            yield Row(user_id=key[0], first=first, last=first, records=0, total=0.0)


def sessions_stream(stream: DataFrame, target_path: str, checkpoint: str, gap_minutes: int = 30, available_now: bool = True):
    """Maintain a table of user sessions; a record counts once, however often and however late it arrives."""
    target = KeyedTable(target_path, ["user_id", "session_start"])
    records = parse_price_records(stream, ["user_id", "event_time", "price"]).dropDuplicates(["record_id"]).dropna(subset=["user_id", "event_time"])
    timed = records.select("user_id", F.unix_seconds("event_time").alias("at"), "price")
    changed = timed.groupBy("user_id").transformWithState(
        SessionProcessor(60 * gap_minutes), "user_id string, first bigint, last bigint, records bigint, total double", "Update", "None")
    named = changed.select("user_id", F.timestamp_seconds("first").alias("session_start"), F.timestamp_seconds("last").alias("session_end"), "records", F.col("total").alias("total_price"))
    writer = (named.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: target.upsert(batch.sparkSession, batch_id, batch)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with rocksdb_state(stream.sparkSession):
        return writer.start()


def read_sessions(spark: SparkSession, target_path: str) -> DataFrame:
    """The sessions so far."""
    return KeyedTable(target_path, ["user_id", "session_start"]).read(spark, SESSION_SCHEMA).where("records > 0")
