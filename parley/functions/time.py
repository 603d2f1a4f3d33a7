"""Fixed instants as Spark literals, independent of any time zone setting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def as_utc(moment: dt.datetime) -> dt.datetime:
    """A naive datetime is read as UTC; an aware one is converted to UTC."""
    return moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)


def instant(moment: dt.datetime) -> Column:
    """A TIMESTAMP literal for ``moment`` (naive values are UTC)."""
    micros = int((as_utc(moment) - dt.datetime(1970, 1, 1, tzinfo=UTC)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def days_after(moment: dt.datetime, days: int) -> Column:
    return instant(as_utc(moment) + dt.timedelta(days=days))
