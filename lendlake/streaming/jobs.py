"""Streaming jobs: audit ingestion, hourly audit activity, daily message
volume and per-user unread badges.

Sources are read with declared schemas.  No row is dropped for being late:
counts are written per micro-batch and added up on reading, and re-shipped
copies of an audit row (same log_id and content) are found among the rows
already stored.  All jobs keep their progress in a checkpoint under the
session's shared work folder, so a restart resumes where the last committed
micro-batch ended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.clock import utc_date
from lendlake.session import work_dir
from lendlake.sources.store import is_file
from lendlake.sources.tables import SCHEMAS, table_path
from lendlake.streaming.sinks import ChangelogSink, UniqueRowSink

# Upper bound on new files per micro-batch, so a large backlog is taken in
# several bounded batches rather than one.
FILES_PER_TRIGGER = 1000


def read_stream(spark: SparkSession, path: str, table: str,
                max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """A library table as a stream of its files, in file order.  A table
    stored as one file is streamed from its folder, filtered to that file."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    location = table_path(path, table)
    if is_file(spark, location):
        folder, name = location.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(location)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _state_dir(spark: SparkSession, name: str, state_dir: str | None) -> str:
    return state_dir or f"{work_dir(spark)}/streams/{name}-{uuid.uuid4().hex}"


def audit_table(state_dir: str) -> UniqueRowSink:
    """Where a stream keeps the audit rows that it has seen."""
    return UniqueRowSink(f"{state_dir}/table", "log_id", "timestamp")


INGEST_AUDIT_STREAM_SQL = "SELECT DISTINCT * FROM audit_logs"


def start_audit_ingest(spark: SparkSession, path: str, state_dir: str,
                       max_files_per_trigger: int | None = FILES_PER_TRIGGER,
                       available_now: bool = True):
    """Start the ingestion stream into ``audit_table(state_dir)``."""
    writer = (read_stream(spark, path, "audit_logs", max_files_per_trigger).writeStream
              .foreachBatch(audit_table(state_dir).write_batch)
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingest_audit_stream(spark: SparkSession, path: str, state_dir: str | None = None) -> DataFrame:
    """Ingest the audit log as a stream; returns the resulting table."""
    state = _state_dir(spark, "ingest_audit", state_dir)
    _run(start_audit_ingest(spark, path, state))
    return audit_table(state).rows(spark, SCHEMAS["audit_logs"])


ACTIVITY_SCHEMA = "hour_start TIMESTAMP, user_id BIGINT, events BIGINT"


def start_audit_activity(spark: SparkSession, path: str, state_dir: str,
                         max_files_per_trigger: int | None = FILES_PER_TRIGGER):
    seen = audit_table(state_dir)
    sink = ChangelogSink(f"{state_dir}/changes", additive=True)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("log_id", "timestamp", "user_id")
        seen.write_batch(rows, batch_id)
        hourly = (seen.rows(batch.sparkSession, rows.schema, batch_id)
                  .groupBy(F.window("timestamp", "1 hour"), "user_id")
                  .agg(F.count(F.lit(1)).alias("events"))
                  .select(F.col("window.start").alias("hour_start"), "user_id", "events"))
        sink.write_batch(hourly, batch_id)

    return (read_stream(spark, path, "audit_logs", max_files_per_trigger).writeStream
            .foreachBatch(write_batch).option("checkpointLocation", f"{state_dir}/checkpoint")
            .trigger(availableNow=True).start())


def audit_activity_stream(spark: SparkSession, path: str,
                          state_dir: str | None = None) -> DataFrame:
    """Hourly audit activity per user (copies counted once, late rows
    included)."""
    state = _state_dir(spark, "audit_activity", state_dir)
    _run(start_audit_activity(spark, path, state))
    return ChangelogSink(f"{state}/changes", additive=True).latest(
        spark, ["hour_start", "user_id"], ACTIVITY_SCHEMA)


AUDIT_ACTIVITY_STREAM_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, timestamp) AS hour_start, user_id,
       count(DISTINCT log_id) AS events
FROM audit_logs WHERE timestamp IS NOT NULL GROUP BY ALL
"""

VOLUME_SCHEMA = ("day DATE, message_type STRING, priority STRING, messages BIGINT, "
                 "unread BIGINT")


def start_message_volume(spark: SparkSession, path: str, state_dir: str,
                         max_files_per_trigger: int | None = FILES_PER_TRIGGER):
    sink = ChangelogSink(f"{state_dir}/changes", additive=True)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        daily = (batch.where("sent_date is not null")
                 .groupBy(utc_date(F.col("sent_date")).alias("day"), "message_type", "priority")
                 .agg(F.count(F.lit(1)).alias("messages"),
                      F.count_if(F.col("is_read") == F.lit(False)).alias("unread")))
        sink.write_batch(daily, batch_id)

    return (read_stream(spark, path, "messages", max_files_per_trigger).writeStream
            .foreachBatch(write_batch).option("checkpointLocation", f"{state_dir}/checkpoint")
            .trigger(availableNow=True).start())


def message_volume_stream(spark: SparkSession, path: str,
                          state_dir: str | None = None) -> DataFrame:
    """Daily message counts per type and priority, late rows included."""
    state = _state_dir(spark, "message_volume", state_dir)
    _run(start_message_volume(spark, path, state))
    return ChangelogSink(f"{state}/changes", additive=True).latest(
        spark, ["day", "message_type", "priority"], VOLUME_SCHEMA)


MESSAGE_VOLUME_STREAM_SQL = """
SELECT CAST(time_bucket(INTERVAL 1 DAY, sent_date) AS DATE) AS day, message_type, priority,
       count(*) AS messages, count(*) FILTER (WHERE is_read = false) AS unread
FROM messages WHERE sent_date IS NOT NULL GROUP BY ALL
"""

BADGE_SCHEMA = "to_user_id BIGINT, unread BIGINT, total BIGINT"


def start_unread_badges(spark: SparkSession, path: str, state_dir: str,
                        max_files_per_trigger: int | None = FILES_PER_TRIGGER):
    msgs = read_stream(spark, path, "messages", max_files_per_trigger)
    badges = (msgs.filter(F.col("to_user_id").isNotNull()).groupBy("to_user_id")
              .agg(F.count_if(F.col("is_read") == F.lit(False)).alias("unread"),
                   F.count(F.lit(1)).alias("total")))
    sink = ChangelogSink(f"{state_dir}/changes")
    return (badges.writeStream.outputMode("update").foreachBatch(sink.write_batch)
            .option("checkpointLocation", f"{state_dir}/checkpoint")
            .trigger(availableNow=True).start())


UNREAD_BADGE_STREAM_SQL = """
SELECT to_user_id, count(*) FILTER (WHERE is_read = false) AS unread, count(*) AS total
FROM messages WHERE to_user_id IS NOT NULL GROUP BY to_user_id
"""


def unread_badge_stream(spark: SparkSession, path: str, state_dir: str | None = None) -> DataFrame:
    """Each recipient's unread and total direct-message counts."""
    state = _state_dir(spark, "unread_badges", state_dir)
    _run(start_unread_badges(spark, path, state))
    return ChangelogSink(f"{state}/changes").latest(spark, ["to_user_id"], BADGE_SCHEMA)
