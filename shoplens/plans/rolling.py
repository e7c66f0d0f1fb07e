"""Active devices of the last day, week and month, and of any range of hours, from stored hourly sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import intake, sketches
from shoplens.session import input_tag, work_dir
from shoplens.sources.sinks import PartTable
from shoplens.sources.tables import no_rows, read_table


def active_devices_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Take in new logs and return the active devices of the last 24 hours, 7 days and 30 days, for every active hour.

    ``root`` may hold all logs or just the next slice: earlier logs are not read
    again, and logs taken in twice count once.
    """
    path = out or work_dir(spark, f"active_devices/v1/{input_tag(root)}")
    table = PartTable(path)
    new = sketches.hour_sketches(intake.activity(read_table(spark, root, "app_logs")))
    table.write(new, table.next_batch_id(spark))
    return sketches.rolling(table.read(spark, new))


def active_between(spark: SparkSession, path: str, first: dt.datetime, end: dt.datetime) -> DataFrame:
    """Devices active from the hour ``first`` to before the hour ``end`` (UTC), from the sketches of those days under ``path``."""
    days = {str(first.date() + dt.timedelta(days=i)) for i in range((end.date() - first.date()).days + 1)}
    like = sketches.hour_sketches(intake.activity(no_rows(spark, "app_logs")))
    hour = F.col("hour_start")
    held = PartTable(path).read(spark, like, days).filter((hour >= F.lit(str(first)).cast("timestamp")) & (hour < F.lit(str(end)).cast("timestamp")))
    return sketches.united(held).select(F.coalesce(F.theta_sketch_estimate("devices"), F.lit(0)).cast("double").alias("active_devices"))
