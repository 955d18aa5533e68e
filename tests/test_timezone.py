"""Results do not depend on the session time zone: the clock works in UTC
epoch terms throughout, so changing spark.sql.session.timeZone must not
change any row."""

import pytest
from pyspark.sql import functions as F

from lendlake.plans import jobs
from lendlake.streaming import jobs as streams

from oracle import data_dir

JOBS = ["overdue_loans", "loans_due_soon", "renewal_status", "return_notifications",
        "expire_audit", "recent_activity", "loan_trends", "assess_overdue_fines",
        "daily_fine_runs", "reminder_outbox", "active_announcements", "member_stats"]


def as_rows(df):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "timestamp"
            else F.col(f.name) for f in df.schema.fields]
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture
def zones(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield ["UTC", "America/Los_Angeles", "Asia/Kolkata"]
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", JOBS)
def test_job_is_zone_independent(spark, zones, name):
    results = []
    for zone in zones:
        spark.conf.set("spark.sql.session.timeZone", zone)
        results.append(as_rows(getattr(jobs, name)(spark, data_dir("sf0.01"))))
    assert results[0] == results[1] == results[2]


def test_stream_windows_are_zone_independent(spark, zones, tmp_path):
    results = []
    for zone in zones:
        spark.conf.set("spark.sql.session.timeZone", zone)
        df = streams.message_volume_stream(spark, data_dir("sf0.01"),
                                           state_dir=str(tmp_path / zone.replace("/", "_")))
        results.append(as_rows(df))
    assert results[0] == results[1] == results[2]
