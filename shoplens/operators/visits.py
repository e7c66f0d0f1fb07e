"""Visits: runs of one device's records without a long pause.

Records are first joined into runs within each device and hour, so a very busy
device is spread over many tasks. Only the runs, a few per device and hour, are
then put in order per device and joined across hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.json import field_text, nonempty_string
from shoplens.operators.intake import is_launch_type, parsed

#: A pause of more seconds than this starts a new visit.
PAUSE = 1800
FLAGS = {"clicked": "clickItem", "carted": "addCart", "claimed": "coupon"}


def _run_number(start: Column, end: Column, over) -> Column:
    """Number of the run a row belongs to: one more after each pause since the row before."""
    pause = F.unix_micros(start) - F.unix_micros(F.lag(end).over(over)) > PAUSE * 1_000_000
    return F.coalesce(pause, F.lit(False)).cast("int")


def visits(logs: DataFrame) -> DataFrame:
    """One row per device and visit: its times, launches, actions, accounts and what was done."""
    obj, uid = F.col("obj"), field_text(F.col("obj"), "uid")
    launch = is_launch_type(obj)
    records = parsed(logs).filter(nonempty_string(obj, "mid")).select(
        field_text(obj, "mid").alias("mid"),
        F.date_trunc("hour", "ingest_ts").alias("hour"),
        "ingest_ts",
        launch.alias("launch"),
        F.when(F.length(uid) > 0, uid).alias("uid"),
        F.when(~launch, field_text(obj, "evid")).alias("evid"),
    )
    in_hour = Window.partitionBy("mid", "hour").orderBy("ingest_ts")
    runs = (
        records.withColumn("new", _run_number(F.col("ingest_ts"), F.col("ingest_ts"), in_hour))
        .withColumn("run", F.sum("new").over(in_hour))
        .groupBy("mid", "hour", "run")
        .agg(
            F.min("ingest_ts").alias("start"),
            F.max("ingest_ts").alias("end"),
            F.count_if("launch").alias("launches"),
            F.count_if(~F.col("launch")).alias("actions"),
            F.collect_set("uid").alias("uids"),
            *(F.coalesce(F.bool_or(F.col("evid") == evid), F.lit(False)).alias(flag) for flag, evid in FLAGS.items()),
        )
    )
    of_device = Window.partitionBy("mid").orderBy("start")
    return (
        runs.withColumn("new", _run_number(F.col("start"), F.col("end"), of_device))
        .withColumn("visit", F.sum("new").over(of_device))
        .groupBy("mid", "visit")
        .agg(
            F.min("start").alias("visit_start"),
            F.max("end").alias("visit_end"),
            F.sum("launches").alias("launches"),
            F.sum("actions").alias("actions"),
            F.size(F.array_distinct(F.flatten(F.collect_list("uids")))).cast("bigint").alias("accounts"),
            *(F.bool_or(flag).alias(flag) for flag in FLAGS),
        )
        .drop("visit")
    )
