"""Distinct devices over any range of hours from one mergeable sketch per hour.

A theta sketch holds up to ``2 ** SIZE`` hashed values and is exact until then;
beyond, its standard error is below 1%. Sketches are united like sets, so the
same logs taken in twice, or hours counted twice, change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.sinks import store

#: Logarithm of the values that a sketch keeps: 16,384.
SIZE = 14


def hour_sketches(activity_rows: DataFrame) -> DataFrame:
    """``dt, hour_start, devices``: a sketch of the devices active in each hour."""
    hour = F.date_trunc("hour", "ingest_ts").alias("hour_start")
    sketched = activity_rows.groupBy(hour).agg(F.theta_sketch_agg("mid", SIZE).alias("devices"))
    return sketched.select(F.to_date("hour_start").alias("dt"), "hour_start", "devices")


def united(sketches: DataFrame, *keys: str) -> DataFrame:
    """One sketch per key from all of its sketches."""
    return sketches.groupBy(*keys).agg(F.theta_union_agg("devices", SIZE).alias("devices"))


def _spread(sketches: DataFrame, hours_later: range) -> DataFrame:
    """Count each sketch in the hours so many hours later as well."""
    later = F.explode(F.array(*(F.expr(f"INTERVAL {hours} HOURS") for hours in hours_later))).alias("later")
    return sketches.select("hour_start", later, "devices").select((F.col("hour_start") + F.col("later")).alias("hour_start"), "devices")


def rolling(sketches: DataFrame) -> DataFrame:
    """Devices active in the 24, 168 and 720 hours that end with each hour of ``sketches``: ``hour_start, last_24h, last_7d, last_30d``.

    Longer stretches are put together from shorter ones, so an hour is copied
    24 times in all, not 720 times.
    """
    hours = store(united(sketches, "hour_start"), "hours")
    eight = store(united(_spread(hours, range(8)), "hour_start"), "hours-8")
    day = store(united(_spread(eight, range(0, 24, 8)), "hour_start"), "hours-24")
    week = store(united(_spread(day, range(0, 168, 24)), "hour_start"), "hours-168")
    month = united(_spread(week, range(0, 672, 168)).union(_spread(day, range(672, 720, 24))), "hour_start")
    estimate = lambda rows, name: rows.select("hour_start", F.theta_sketch_estimate("devices").cast("double").alias(name))
    found = hours.select("hour_start")
    for rows, name in ((day, "last_24h"), (week, "last_7d"), (month, "last_30d")):
        found = found.join(estimate(rows, name), "hour_start")
    return found
