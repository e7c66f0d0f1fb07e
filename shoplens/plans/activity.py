"""Daily active devices, new devices and accounts, and the activity tiles over ``app_logs``.

Reports about one day read only that day and the day before: the range filter
on ``ingest_ts`` is applied to the raw scan, where Parquet skips row groups.
Reports that need a device's first day ever read the whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.time import as_date, within_days
from shoplens.operators import activity, intake, visits
from shoplens.plans import defaults
from shoplens.sources.tables import read_table


def _launches(spark: SparkSession, root: str, first: dt.date | None = None, days: int = 1) -> DataFrame:
    logs = read_table(spark, root, "app_logs")
    if first is not None:
        logs = logs.filter(within_days(F.col("ingest_ts"), first, days))
    return intake.launches(logs)


def _activity(spark: SparkSession, root: str, first: dt.date | None = None, days: int = 1) -> DataFrame:
    logs = read_table(spark, root, "app_logs")
    if first is not None:
        logs = logs.filter(within_days(F.col("ingest_ts"), first, days))
    return intake.activity(logs)


def daily_active_devices(spark: SparkSession, root: str) -> DataFrame:
    """Each device's first launch per UTC day, with its launch fields."""
    return activity.daily_active_devices(_launches(spark, root))


def first_launch_per_device(spark: SparkSession, root: str) -> DataFrame:
    """The earliest launch per device and day, and the day's launch count."""
    return activity.first_launches(_launches(spark, root)).select("log_date", "mid", "seq", "ingest_ts", "launches")


def dau_total(spark: SparkSession, root: str, day=defaults.DAY) -> DataFrame:
    """Distinct devices launching on the day (0 when none)."""
    day = as_date(day)
    return activity.dau_total(_launches(spark, root, day), day)


def dau_hourly(spark: SparkSession, root: str, day=defaults.DAY) -> DataFrame:
    """Devices per hour of their first launch on the day; empty hours left out."""
    day = as_date(day)
    return activity.hourly_first_launches(_launches(spark, root, day), day)


def dau_hourly_filled(spark: SparkSession, root: str, day=defaults.DAY) -> DataFrame:
    """Devices per hour of their first launch on the day, all 24 hours, empty ones 0."""
    day = as_date(day)
    by_hour = activity.hourly_first_launches(_launches(spark, root, day), day).withColumnRenamed("log_hour", "hour")
    return activity.fill_hours(spark, by_hour, ["dau"]).withColumnRenamed("hour", "log_hour")


def dau_vs_yesterday(spark: SparkSession, root: str, day=defaults.DAY) -> DataFrame:
    """24 hours: devices first launching in each hour of the day and of the day before."""
    day = as_date(day)
    return activity.hourly_vs_day_before(_launches(spark, root, day - dt.timedelta(days=1), 2), day)


def cumulative_dau(spark: SparkSession, root: str, day=defaults.DAY) -> DataFrame:
    """24 hours: devices first seen at or before each hour, for the day and the day before."""
    day = as_date(day)
    return activity.hourly_vs_day_before(_launches(spark, root, day - dt.timedelta(days=1), 2), day, cumulative=True)


def new_devices(spark: SparkSession, root: str) -> DataFrame:
    """Per day: devices launching for the first time ever, and all active devices."""
    return activity.new_devices(_launches(spark, root))


def daily_new_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Per day: accounts launching for the first time ever, and all launching accounts."""
    return activity.new_accounts(_launches(spark, root))


def dau_incremental(spark: SparkSession, root: str, split_seq: int | None = None) -> DataFrame:
    """New-batch launches of unseen keys; the split defaults to the middle of the table's seq range."""
    launches = _launches(spark, root)
    if split_seq is None:
        split_seq = seq_midpoint(spark, root)
    return activity.incremental(launches, split_seq)


def seq_midpoint(spark: SparkSession, root: str) -> int:
    """Middle of the seq range of ``app_logs`` (one aggregate row read back)."""
    row = read_table(spark, root, "app_logs").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    return 0 if row["lo"] is None else (row["lo"] + row["hi"]) // 2


def dau_batch_counts(spark: SparkSession, root: str, width: int = defaults.BATCH_WIDTH) -> DataFrame:
    """Per launch batch of ``width`` seq units: launches, launches of unseen keys, new keys."""
    return activity.batch_counts(_launches(spark, root), width)


def daily_launches(spark: SparkSession, root: str) -> DataFrame:
    """Launch rows per day over a gap-free calendar, with the change on the day before."""
    return activity.daily_launches(_launches(spark, root))


def hourly_active_devices(spark: SparkSession, root: str, day=defaults.DAY) -> DataFrame:
    """24 hours: distinct active devices per hour of the day and the day before, with the change."""
    day = as_date(day)
    return activity.hourly_active(_activity(spark, root, day - dt.timedelta(days=1), 2), day)


def activity_tiles_change(spark: SparkSession, root: str, day=defaults.DAY) -> DataFrame:
    """The four activity tiles of the day and the day before, with their change."""
    day = as_date(day)
    return activity.activity_tiles(_launches(spark, root), _activity(spark, root, day - dt.timedelta(days=1), 2), day)


def dau_approx_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily active devices for every day (exact below 1,000)."""
    return activity.approx_distinct(_launches(spark, root), ["log_date"], "mid", "dau_approx")


def hourly_active_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active devices per day and hour (exact below 1,000)."""
    return activity.approx_distinct(_activity(spark, root), ["log_date", "log_hour"], "mid", "devices_approx")


def device_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of each day's new devices come back on every later day."""
    return activity.retention(_launches(spark, root))


def device_visits(spark: SparkSession, root: str) -> DataFrame:
    """Every device's launches and actions split into visits by pauses of over half an hour."""
    return visits.visits(read_table(spark, root, "app_logs"))
