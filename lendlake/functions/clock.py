"""The report clock.

No operator reads the wall clock: every job takes an explicit ``as_of``
instant in UTC, and "today" is its UTC date.  Elapsed-time arithmetic goes
through epoch numbers (``unix_date``, ``unix_seconds``) so results do not
depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
DEFAULT_AS_OF = "2024-07-01 12:00:00"


@dataclass(frozen=True)
class AsOf:
    instant: dt.datetime  # timezone-aware, UTC

    @classmethod
    def of(cls, value: "AsOf | str | dt.datetime | dt.date | None" = None) -> "AsOf":
        if value is None:
            value = DEFAULT_AS_OF
        if isinstance(value, AsOf):
            return value
        if isinstance(value, str):
            value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
        if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
            value = dt.datetime.combine(value, dt.time())
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return cls(value.astimezone(dt.timezone.utc))

    @property
    def today(self) -> dt.date:
        return self.instant.date()

    @property
    def epoch_seconds(self) -> int:
        return int(self.instant.timestamp())

    @property
    def epoch_days(self) -> float:
        """The instant as fractional days since 1970-01-01 UTC."""
        return self.instant.timestamp() / SECONDS_PER_DAY

    def ts(self) -> Column:
        return F.lit(self.instant.strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")

    def today_col(self) -> Column:
        return F.lit(self.today)

    def days_ago(self, n: int) -> Column:
        return F.lit(self.today - dt.timedelta(days=n))

    def midnight_days_ago(self, n: int) -> Column:
        """Timestamp of 00:00 UTC on today - n."""
        day = self.today - dt.timedelta(days=n)
        return F.lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def days_since(date_col: Column, as_of: AsOf) -> Column:
    """Fractional days from 00:00 UTC of ``date_col`` to ``as_of``."""
    return F.lit(as_of.epoch_days) - F.unix_date(date_col).cast("double")


def utc_date(ts_col: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts_col) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts_col: Column) -> Column:
    """Start of the UTC clock hour holding a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts_col) / 3600) * 3600)
