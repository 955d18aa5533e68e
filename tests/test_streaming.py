"""Streaming jobs: final results against batch SQL, and restarts.

The restart test splits a table into several files, stops each stream after
its first micro-batch and starts it again from the same checkpoint; the
final result must equal an uninterrupted run's.
"""

import os
import time

import numpy as np
import pyarrow.parquet as pq
import pytest

from lendlake.streaming import jobs as streams

from oracle import assert_same, data_dir, duck

ACTIVITY_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, timestamp) AS hour_start, user_id,
       count(DISTINCT log_id) AS events
FROM audit_logs WHERE timestamp IS NOT NULL GROUP BY ALL
"""
VOLUME_SQL = """
SELECT CAST(time_bucket(INTERVAL 1 DAY, sent_date) AS DATE) AS day, message_type, priority,
       count(*) AS messages, count(*) FILTER (WHERE is_read = false) AS unread
FROM messages WHERE sent_date IS NOT NULL GROUP BY ALL
"""
BADGE_SQL = """
SELECT to_user_id, count(*) FILTER (WHERE is_read = false) AS unread, count(*) AS total
FROM messages WHERE to_user_id IS NOT NULL GROUP BY to_user_id
"""
INGEST_SQL = "SELECT DISTINCT * FROM audit_logs"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    ("ingest_audit_stream", INGEST_SQL), ("audit_activity_stream", ACTIVITY_SQL),
    ("message_volume_stream", VOLUME_SQL), ("unread_badge_stream", BADGE_SQL)])
def test_stream_matches_batch(spark, tmp_path, folder, job, sql):
    path = data_dir(folder)
    df = getattr(streams, job)(spark, path, state_dir=str(tmp_path / job))
    assert_same(df, duck(path), sql)


def _split_table(src: str, dest_dir: str, table: str, parts: int) -> None:
    """Write a table as ``parts`` files, its rows in random order."""
    data = pq.read_table(os.path.join(src, f"{table}.parquet"))
    data = data.take(np.random.default_rng(4).permutation(data.num_rows))
    folder = os.path.join(dest_dir, f"{table}.parquet")
    os.makedirs(folder)
    step = -(-data.num_rows // parts)
    for i in range(parts):
        pq.write_table(data.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
        time.sleep(0.05)


def _stop_after_first_batch(query) -> None:
    deadline = time.time() + 120
    while time.time() < deadline and not query.recentProgress:
        time.sleep(0.2)
    query.stop()


def test_ingest_and_activity_survive_restart(spark, tmp_path):
    src = data_dir("sf0.01")
    _split_table(src, str(tmp_path / "lib"), "audit_logs", 4)
    lib = str(tmp_path / "lib")
    state = str(tmp_path / "ingest")
    _stop_after_first_batch(streams.start_audit_ingest(spark, lib, state, max_files_per_trigger=1))
    streams.start_audit_ingest(spark, lib, state, max_files_per_trigger=1).awaitTermination()
    table = streams.audit_table(state).rows(spark, streams.SCHEMAS["audit_logs"])
    assert_same(table, duck(src), INGEST_SQL)

    act = str(tmp_path / "activity")
    _stop_after_first_batch(streams.start_audit_activity(spark, lib, act, max_files_per_trigger=1))
    streams.start_audit_activity(spark, lib, act, max_files_per_trigger=1).awaitTermination()
    result = streams.ChangelogSink(f"{act}/changes", additive=True).latest(
        spark, ["hour_start", "user_id"], streams.ACTIVITY_SCHEMA)
    assert_same(result, duck(src), ACTIVITY_SQL)


def test_message_streams_survive_restart(spark, tmp_path):
    src = data_dir("sf0.01")
    _split_table(src, str(tmp_path / "lib"), "messages", 3)
    lib = str(tmp_path / "lib")
    vol = str(tmp_path / "volume")
    _stop_after_first_batch(streams.start_message_volume(spark, lib, vol, max_files_per_trigger=1))
    streams.start_message_volume(spark, lib, vol, max_files_per_trigger=1).awaitTermination()
    result = streams.ChangelogSink(f"{vol}/changes", additive=True).latest(
        spark, ["day", "message_type", "priority"], streams.VOLUME_SCHEMA)
    assert_same(result, duck(src), VOLUME_SQL)

    badges = str(tmp_path / "badges")
    _stop_after_first_batch(streams.start_unread_badges(spark, lib, badges,
                                                        max_files_per_trigger=1))
    streams.start_unread_badges(spark, lib, badges, max_files_per_trigger=1).awaitTermination()
    result = streams.ChangelogSink(f"{badges}/changes").latest(spark, ["to_user_id"],
                                                               streams.BADGE_SCHEMA)
    assert_same(result, duck(src), BADGE_SQL)


def test_compacted_changelog_reads_the_same(spark, tmp_path):
    src = data_dir("sf0.01")
    _split_table(src, str(tmp_path / "lib"), "messages", 3)
    lib = str(tmp_path / "lib")
    state = str(tmp_path / "badges")
    _stop_after_first_batch(streams.start_unread_badges(spark, lib, state,
                                                        max_files_per_trigger=1))
    sink = streams.ChangelogSink(f"{state}/changes")
    assert sink.compact(spark, ["to_user_id"], streams.BADGE_SCHEMA) is not None
    assert sink.compact(spark, ["to_user_id"], streams.BADGE_SCHEMA) is None
    streams.start_unread_badges(spark, lib, state, max_files_per_trigger=1).awaitTermination()
    assert_same(sink.latest(spark, ["to_user_id"], streams.BADGE_SCHEMA), duck(src), BADGE_SQL)
    sink.compact(spark, ["to_user_id"], streams.BADGE_SCHEMA)
    assert_same(sink.latest(spark, ["to_user_id"], streams.BADGE_SCHEMA), duck(src), BADGE_SQL)
