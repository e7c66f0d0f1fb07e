"""UTC day and hour helpers. The session clock is pinned to UTC (see ``shoplens.session``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_STAMP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_DAY = r"^\d{4}-\d{2}-\d{2}$"


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp."""
    return F.unix_millis(ts)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session clock is UTC)."""
    return F.to_date(ts)


def hour2(ts: Column) -> Column:
    """Two-digit hour '00' to '23'."""
    return F.lpad(F.hour(ts).cast("string"), 2, "0")


def parse_stamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a UTC timestamp, null when it does not match exactly."""
    return F.when(text.rlike(_STAMP), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def parse_day(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a date, null when it does not match or is no real date."""
    return F.when(text.rlike(_DAY), F.try_to_date(text, "yyyy-MM-dd"))


def as_date(day: str | dt.date) -> dt.date:
    """A date given as a ``date`` or as ``yyyy-MM-dd`` text."""
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def hours24(spark):
    """The 24 two-digit hours as a one-column DataFrame ``hour``; the frame to fill a sparse series."""
    return spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))


def day_start(day: dt.date) -> Column:
    """Midnight UTC of a day as a timestamp literal (folds to a constant, so it reaches the Parquet scan)."""
    return F.to_timestamp(F.lit(f"{day.isoformat()} 00:00:00"))


def within_days(ts: Column, first: dt.date, days: int = 1) -> Column:
    """``ts`` falls on one of ``days`` UTC days starting with ``first``.

    Written as a range on the raw timestamp so the predicate is pushed to the
    Parquet reader and skips row groups outside the days.
    """
    return (ts >= day_start(first)) & (ts < day_start(first + dt.timedelta(days=days)))


def ms_between(later: Column, earlier: Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``, the microsecond difference truncated toward zero."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.when(micros >= 0, F.floor(micros / 1000)).otherwise(F.ceil(micros / 1000)).cast("bigint")
