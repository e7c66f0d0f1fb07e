"""Daily active devices (DAU) and the activity tiles built on launches.

A launch is a parsed log with type exactly 'startup' and a non-empty string
``mid`` (see ``intake.launches``). A device counts once per UTC day; its first
launch of the day is the one with the smallest ``(ingest_ts, seq)``.

First launches are found with ``min(struct(ingest_ts, seq, ...))`` per key: a
hash aggregate that combines map-side, so a device sending a large share of
all launches is reduced in every task before the shuffle, instead of being
sorted whole in one window partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.json import field_text
from shoplens.functions.numbers import change_pct
from shoplens.functions.time import epoch_ms, hours24

DAU_FIELDS = ["uid", "appid", "area", "os", "ch", "type", "vs"]


def first_launches(launch_rows: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """One row per ``(log_date, mid)``: its earliest launch and the number of launches.

    Columns: ``log_date, mid, seq, ingest_ts, log_hour, launches`` plus ``payload`` columns.
    """
    payload = payload or []
    first = F.min(F.struct("ingest_ts", "seq", "log_hour", *payload)).alias("first")
    return launch_rows.groupBy("log_date", "mid").agg(first, F.count(F.lit(1)).alias("launches")).select(
        "log_date", "mid", "first.*", "launches"
    )


def daily_active_devices(launch_rows: DataFrame) -> DataFrame:
    """The DAU table: each device's first launch per UTC day with its launch fields."""
    obj = F.col("obj")
    with_fields = launch_rows.select(
        "log_date", "mid", "seq", "ingest_ts", "log_hour", *[field_text(obj, f).alias(f) for f in DAU_FIELDS]
    )
    return first_launches(with_fields, DAU_FIELDS).select(
        "log_date", "mid", *DAU_FIELDS, "log_hour", epoch_ms(F.col("ingest_ts")).alias("ts")
    )


def dau_total(launch_rows: DataFrame, day: dt.date) -> DataFrame:
    """Distinct devices with a launch on the day; 0 when none."""
    return launch_rows.filter(F.col("log_date") == F.lit(day)).agg(
        F.lit(day).alias("log_date"), F.count_distinct("mid").alias("dau")
    )


def hourly_first_launches(launch_rows: DataFrame, day: dt.date) -> DataFrame:
    """Devices per hour of their first launch on the day, hours without any left out."""
    firsts = first_launches(launch_rows.filter(F.col("log_date") == F.lit(day)))
    return firsts.groupBy("log_hour").agg(F.count(F.lit(1)).alias("dau"))


def hourly_vs_day_before(launch_rows: DataFrame, day: dt.date, cumulative: bool = False) -> DataFrame:
    """24 rows ``log_hour, today, yesterday``: devices by hour of first launch on the day and the day before.

    With ``cumulative`` each hour counts the devices first seen at or before it.
    """
    before = day - dt.timedelta(days=1)
    firsts = first_launches(launch_rows.filter(F.col("log_date").isin(F.lit(day), F.lit(before))))
    by_hour = firsts.groupBy(F.col("log_hour").alias("hour")).agg(
        F.count_if(F.col("log_date") == F.lit(day)).alias("today"),
        F.count_if(F.col("log_date") == F.lit(before)).alias("yesterday"),
    )
    series = fill_hours(launch_rows.sparkSession, by_hour, ["today", "yesterday"])
    if cumulative:
        running = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        series = series.select("hour", *[F.sum(c).over(running).alias(c) for c in ("today", "yesterday")])
    return series.withColumnRenamed("hour", "log_hour")


def fill_hours(spark, by_hour: DataFrame, value_cols: list[str], zero=0) -> DataFrame:
    """Left-join a sparse hourly series onto all 24 hours, missing values becoming ``zero``.

    The hour frame has 24 rows, so the join is a broadcast of the aggregated
    series (at most 24 rows) with no shuffle of raw data.
    """
    return (
        hours24(spark)
        .join(F.broadcast(by_hour), "hour", "left")
        .select("hour", *[F.coalesce(F.col(c), F.lit(zero)).alias(c) for c in value_cols])
        .orderBy("hour")
    )


def device_days(rows: DataFrame, key: str = "mid") -> DataFrame:
    """``(log_date, <key>, first_day)`` for every day a key is active, ``first_day`` being its first day overall.

    One shuffle on the key: each key's distinct days are gathered map-side
    (a key is active on at most as many days as the calendar holds), then
    exploded back with the first day alongside.
    """
    days = rows.groupBy(key).agg(F.collect_set("log_date").alias("days"))
    return days.select(key, F.explode("days").alias("log_date"), F.array_min("days").alias("first_day"))


def new_devices(launch_rows: DataFrame) -> DataFrame:
    """Per day with launches: devices launching for the first time ever, and all active devices."""
    return (
        device_days(launch_rows, "mid")
        .groupBy("log_date")
        .agg(
            F.count_if(F.col("log_date") == F.col("first_day")).alias("new_devices"),
            F.count(F.lit(1)).alias("active"),
        )
    )


def new_accounts(launch_rows: DataFrame) -> DataFrame:
    """Per day with launches by a known account: accounts first seen that day, and all accounts."""
    accounts = launch_rows.filter(F.col("uid_ok"))
    return (
        device_days(accounts, "uid")
        .groupBy("log_date")
        .agg(
            F.count_if(F.col("log_date") == F.col("first_day")).alias("new_accounts"),
            F.count(F.lit(1)).alias("accounts"),
        )
    )


def new_devices_on(launch_rows: DataFrame, day: dt.date) -> DataFrame:
    """One row ``new_devices``: devices whose first launch day over the whole table is the day."""
    firsts = launch_rows.groupBy("mid").agg(F.min("log_date").alias("first_day"))
    return firsts.agg(F.count_if(F.col("first_day") == F.lit(day)).alias("new_devices"))


def incremental(launch_rows: DataFrame, split_seq) -> DataFrame:
    """Launches of a new batch (``seq >= split_seq``) for keys not seen among earlier launches.

    A ``(log_date, mid)`` key is unseen when its smallest ``seq`` lies in the new
    batch, so one aggregation that combines map-side answers it and a device
    with very many launches is never joined to itself.
    """
    keys = launch_rows.groupBy("log_date", "mid").agg(
        F.min("seq").alias("oldest"), F.min(F.struct("ingest_ts", "seq")).alias("first")
    )
    return keys.filter(F.col("oldest") >= split_seq).select(
        "log_date", "mid", "first.seq", epoch_ms(F.col("first.ingest_ts")).alias("ts")
    )


def batch_counts(launch_rows: DataFrame, width: int) -> DataFrame:
    """Per batch of ``width`` seq units: launches, launches of unseen keys and new keys.

    A key's first batch comes from a window over ``(log_date, mid)`` on rows
    already combined to one per key and batch.
    """
    per_key = launch_rows.groupBy("log_date", "mid", F.floor(F.col("seq") / width).alias("batch_id")).agg(
        F.count(F.lit(1)).alias("n")
    )
    first = per_key.withColumn("first_batch", F.min("batch_id").over(Window.partitionBy("log_date", "mid")))
    is_first = F.col("batch_id") == F.col("first_batch")
    return first.groupBy("batch_id").agg(
        F.sum("n").alias("launches"),
        F.sum(F.when(is_first, F.col("n")).otherwise(0)).alias("unseen"),
        F.count_if(is_first).alias("new_devices"),
    )


def calendar(rows: DataFrame, date_col: str = "log_date") -> DataFrame:
    """Every date from the first to the last date in ``rows`` (gaps included), one column ``log_date``."""
    bounds = rows.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("log_date"))


def daily_launches(launch_rows: DataFrame) -> DataFrame:
    """Launch rows per day over a gap-free calendar, with the change on the calendar day before."""
    counts = launch_rows.groupBy("log_date").agg(F.count(F.lit(1)).alias("launches"))
    days = calendar(counts).join(counts, "log_date", "left").select(
        "log_date", F.coalesce("launches", F.lit(0)).alias("launches")
    )
    previous = F.lag("launches").over(Window.orderBy("log_date"))
    return days.select("log_date", "launches", change_pct(F.col("launches"), previous).alias("change_pct"))


def hourly_active(activity_rows: DataFrame, day: dt.date) -> DataFrame:
    """24 rows ``hour, today, yesterday, change_pct``: distinct active devices per hour of the day and the day before."""
    before = day - dt.timedelta(days=1)
    per_hour = (
        activity_rows.filter(F.col("log_date").isin(F.lit(day), F.lit(before)))
        .groupBy(F.col("log_hour").alias("hour"))
        .agg(
            F.count_distinct(F.when(F.col("log_date") == F.lit(day), F.col("mid"))).alias("today"),
            F.count_distinct(F.when(F.col("log_date") == F.lit(before), F.col("mid"))).alias("yesterday"),
        )
    )
    filled = fill_hours(activity_rows.sparkSession, per_hour, ["today", "yesterday"])
    return filled.select("hour", "today", "yesterday", change_pct(F.col("today"), F.col("yesterday")).alias("change_pct"))


def activity_tiles(launch_rows: DataFrame, activity_rows: DataFrame, day: dt.date) -> DataFrame:
    """Four tiles for the day and the day before: new accounts, launches, DAU and the peak hourly actives."""
    before = day - dt.timedelta(days=1)
    two_days = [F.lit(day), F.lit(before)]
    accounts = launch_rows.filter(F.col("uid_ok")).groupBy("uid").agg(F.min("log_date").alias("log_date"))
    new_acc = accounts.filter(F.col("log_date").isin(*two_days)).groupBy("log_date").agg(
        F.count(F.lit(1)).alias("value")
    )
    recent = launch_rows.filter(F.col("log_date").isin(*two_days))
    launches = recent.groupBy("log_date").agg(F.count(F.lit(1)).alias("value"))
    dau = recent.groupBy("log_date").agg(F.count_distinct("mid").alias("value"))
    peak = (
        activity_rows.filter(F.col("log_date").isin(*two_days))
        .groupBy("log_date", "log_hour")
        .agg(F.count_distinct("mid").alias("n"))
        .groupBy("log_date")
        .agg(F.max("n").alias("value"))
    )
    tiles = [("new_accounts", 1, new_acc), ("launches", 2, launches), ("cumulative_dau", 3, dau), ("peak_hour_active", 4, peak)]
    parts = None
    for name, order, df in tiles:
        part = df.select(F.lit(name).alias("tile"), F.lit(order).alias("ord"), "log_date", "value")
        parts = part if parts is None else parts.unionByName(part)
    spark = launch_rows.sparkSession
    frame = spark.createDataFrame([(name, order) for name, order, _ in tiles], "tile string, ord int")
    wide = parts.groupBy("tile").agg(
        F.sum(F.when(F.col("log_date") == F.lit(day), F.col("value"))).alias("today"),
        F.sum(F.when(F.col("log_date") == F.lit(before), F.col("value"))).alias("yesterday"),
    )
    out = frame.join(F.broadcast(wide), "tile", "left").select(
        "tile",
        "ord",
        F.coalesce("today", F.lit(0)).cast("bigint").alias("today"),
        F.coalesce("yesterday", F.lit(0)).cast("bigint").alias("yesterday"),
    )
    return out.select("tile", "today", "yesterday", change_pct(F.col("today"), F.col("yesterday")).alias("change_pct")).orderBy(
        "ord"
    )


def approx_distinct(rows: DataFrame, keys: list[str], value: str, alias: str, exact_below: int = 1000) -> DataFrame:
    """Approximate distinct ``value`` per key group, exact for small groups.

    HyperLogLog++ with 1% relative standard deviation answers every group. The
    groups whose estimate is under twice ``exact_below`` are counted exactly:
    only their rows (a bounded set of small groups) are re-aggregated, so the
    exact pass never handles a large group.
    """
    approx = rows.groupBy(*keys).agg(F.approx_count_distinct(value, 0.01).alias("approx"))
    small = approx.filter(F.col("approx") < 2 * exact_below).select(*keys)
    exact = rows.join(small, keys, "left_semi").groupBy(*keys).agg(F.count_distinct(value).alias("exact"))
    return approx.join(exact, keys, "left").select(
        *keys, F.coalesce(F.col("exact"), F.col("approx")).cast("double").alias(alias)
    )


def retention(launch_rows: DataFrame) -> DataFrame:
    """Per day of first launch and number of days since: how many of that day's new devices launch then.

    Every day up to the last active one has a row, 0 when nobody came back.
    """
    days = launch_rows.select("mid", "log_date").distinct()
    since = days.withColumn("cohort_date", F.min("log_date").over(Window.partitionBy("mid")))
    seen = since.groupBy("cohort_date", F.datediff("log_date", "cohort_date").alias("day_number")).agg(F.count(F.lit(1)).alias("returned"))
    # From here on there is one row per pair of days, whatever the number of devices.
    by_cohort = seen.groupBy("cohort_date").agg(
        F.max_by("returned", -F.col("day_number")).alias("new_devices"), F.max(F.date_add("cohort_date", F.col("day_number"))).alias("last")
    )
    last_day = F.max("last").over(Window.partitionBy(F.lit(0)))
    grid = by_cohort.select("cohort_date", "new_devices", F.datediff(last_day, "cohort_date").alias("n")).select(
        "cohort_date", F.explode(F.sequence(F.lit(0), "n")).alias("day_number"), "new_devices"
    )
    returned = F.coalesce(F.col("returned"), F.lit(0)).alias("returned")
    return grid.join(seen, ["cohort_date", "day_number"], "left").select(
        "cohort_date", "day_number", "new_devices", returned, (returned / F.col("new_devices")).alias("share")
    )
