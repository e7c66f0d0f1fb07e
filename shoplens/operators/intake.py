"""Log intake: parse, stamp, route and quarantine received app logs.

Input rows are ``app_logs`` rows: ``seq, ingest_ts, collector, body``. The body is
the JSON object the app sent. The collector's receive time ``ingest_ts`` is the
event time of every record; any ``ts`` the client sent is replaced by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import json as js
from shoplens.functions.json import field_present, field_text, nonempty_string, parse_object
from shoplens.functions.time import epoch_ms, hour2, utc_date

START, EVENT = "start", "event"
REJECT_REASON = "body is not a single JSON object"

LAUNCH_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "vs"]
EVENT_FIELDS = ["mid", "uid", "appid", "area", "os", "evid", "pgid", "npgid", "itemid"]


def with_object(logs: DataFrame) -> DataFrame:
    """Add ``obj``: the body as a VARIANT when it is exactly one JSON object, else null."""
    return js.with_object(logs, "body")


def parsed(logs: DataFrame) -> DataFrame:
    """Rows whose body is a JSON object, with ``obj`` added."""
    return with_object(logs).filter(F.col("obj").isNotNull())


def is_launch_type(obj) -> F.Column:
    """``type`` is exactly the string 'startup' (case and spaces count)."""
    return F.coalesce(field_text(obj, "type") == F.lit("startup"), F.lit(False))


def topic_of(obj) -> F.Column:
    """'start' for a launch (type exactly 'startup'), 'event' for everything else."""
    return F.when(is_launch_type(obj), F.lit(START)).otherwise(F.lit(EVENT))


def rejects(logs: DataFrame) -> DataFrame:
    """Received logs whose body is not one JSON object, copied unchanged with a reason."""
    return (
        with_object(logs)
        .filter(F.col("obj").isNull())
        .select(
            "seq",
            "ingest_ts",
            "collector",
            "body",
            F.lit(REJECT_REASON).alias("reason"),
        )
    )


def stamped_record(obj, ingest_ts) -> F.Column:
    """The object re-encoded with ``ts`` set to the receive time in epoch ms; every other key kept."""
    fields = F.try_variant_get(obj, "$", "map<string,variant>")
    kept = F.map_filter(fields, lambda k, _: k != F.lit("ts"))
    stamp = F.create_map(F.lit("ts"), epoch_ms(ingest_ts).cast("variant"))
    return F.to_json(F.map_concat(kept, stamp))


def route(logs: DataFrame) -> DataFrame:
    """Stamp and route each parsed log: ``seq, ingest_ts, dt, topic, record``."""
    return parsed(logs).select(
        "seq",
        "ingest_ts",
        utc_date(F.col("ingest_ts")).alias("dt"),
        topic_of(F.col("obj")).alias("topic"),
        stamped_record(F.col("obj"), F.col("ingest_ts")).alias("record"),
    )


def stamp(logs: DataFrame) -> DataFrame:
    """Receive time in epoch ms next to the client's own ``ts`` text, when it sent one."""
    obj = F.col("obj")
    return parsed(logs).select(
        "seq",
        epoch_ms(F.col("ingest_ts")).alias("ts"),
        field_text(obj, "ts").alias("client_ts"),
        field_present(obj, "ts").alias("had_client_ts"),
    )


def route_counts(logs: DataFrame) -> DataFrame:
    """Parsed logs per UTC day and topic."""
    return (
        parsed(logs)
        .groupBy(utc_date(F.col("ingest_ts")).alias("dt"), topic_of(F.col("obj")).alias("topic"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def _time_columns():
    return [
        epoch_ms(F.col("ingest_ts")).alias("ts"),
        utc_date(F.col("ingest_ts")).alias("log_date"),
        hour2(F.col("ingest_ts")).alias("log_hour"),
    ]


def decode_launches(logs: DataFrame) -> DataFrame:
    """Launch records: every parsed log whose type is exactly 'startup'."""
    obj = F.col("obj")
    return (
        parsed(logs)
        .filter(is_launch_type(obj))
        .select(
            "seq",
            *[field_text(obj, f).alias(f) for f in LAUNCH_FIELDS],
            field_text(obj, "type").alias("log_type"),
            *_time_columns(),
        )
    )


def decode_events(logs: DataFrame) -> DataFrame:
    """Behaviour records: every parsed log whose type is not exactly 'startup', absent type included."""
    obj = F.col("obj")
    return parsed(logs).filter(~is_launch_type(obj)).select(
        "seq",
        *[js.field_as_written(obj, F.col("body"), f).alias(f) for f in EVENT_FIELDS],
        field_text(obj, "type").alias("log_type"),
        *_time_columns(),
    )


def launches(logs: DataFrame) -> DataFrame:
    """Launches that count for activity: type exactly 'startup' and a non-empty string ``mid``.

    Columns: ``seq, ingest_ts, log_date, log_hour, mid, uid, uid_ok, obj``; ``uid_ok`` says the
    uid is a non-empty string.
    """
    obj = F.col("obj")
    return (
        parsed(logs)
        .filter(is_launch_type(obj) & nonempty_string(obj, "mid"))
        .select(
            "seq",
            "ingest_ts",
            utc_date(F.col("ingest_ts")).alias("log_date"),
            hour2(F.col("ingest_ts")).alias("log_hour"),
            field_text(obj, "mid").alias("mid"),
            field_text(obj, "uid").alias("uid"),
            nonempty_string(obj, "uid").alias("uid_ok"),
            "obj",
        )
    )


def activity(logs: DataFrame) -> DataFrame:
    """Any parsed log with a non-empty string ``mid``: ``ingest_ts, log_date, log_hour, mid``."""
    obj = F.col("obj")
    return (
        parsed(logs)
        .filter(nonempty_string(obj, "mid"))
        .select(
            "ingest_ts",
            utc_date(F.col("ingest_ts")).alias("log_date"),
            hour2(F.col("ingest_ts")).alias("log_hour"),
            field_text(obj, "mid").alias("mid"),
        )
    )


def behaviour(logs: DataFrame, *more: str) -> DataFrame:
    """Behaviour events that count for alerts: type not exactly 'startup', non-empty string ``mid``.

    Columns: ``seq, ingest_ts, mid, uid, uid_ok, evid, itemid``; ``uid_ok`` says the uid text is not empty.
    Other columns of the logs named in ``more`` are kept.
    """
    obj = F.col("obj")
    return (
        parsed(logs)
        .filter(~is_launch_type(obj) & nonempty_string(obj, "mid"))
        .select(
            "seq",
            "ingest_ts",
            field_text(obj, "mid").alias("mid"),
            field_text(obj, "uid").alias("uid"),
            F.coalesce(F.length(field_text(obj, "uid")) > 0, F.lit(False)).alias("uid_ok"),
            field_text(obj, "evid").alias("evid"),
            field_text(obj, "itemid").alias("itemid"),
            *more,
        )
    )


def resend_duplicates(logs: DataFrame) -> DataFrame:
    """Bodies received two or more times, byte for byte, among bodies that are JSON objects.

    Two passes keep the shuffle small: first count a 64-bit hash and the length of
    every body (a few bytes per row, combined map-side), then group the full text
    only for rows whose hash repeats. AQE broadcasts the repeating hashes when they
    are small and falls back to a shuffle join when they are not.
    """
    keyed = logs.select("seq", "ingest_ts", "body", F.xxhash64("body").alias("h"), F.length("body").alias("n"))
    repeated = keyed.groupBy("h", "n").agg(F.count(F.lit(1)).alias("c")).filter(F.col("c") >= 2).select("h", "n")
    candidates = keyed.join(repeated, ["h", "n"], "left_semi")
    return (
        parsed(candidates)
        .groupBy("body")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("seq").alias("first_seq"),
            F.min("ingest_ts").alias("first_ingest_ts"),
            F.max("ingest_ts").alias("last_ingest_ts"),
        )
        .filter(F.col("copies") >= 2)
        .select(
            "body",
            field_text(parse_object(F.col("body")), "mid").alias("mid"),
            "copies",
            "first_seq",
            "first_ingest_ts",
            "last_ingest_ts",
        )
    )


def with_newest_before(logs: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Add ``newest_before``: the newest ``ingest_ts`` among rows of smaller ``seq``, null for the first.

    Blocks of ``seq`` are worked out apart; a table of one row per block carries the newest time on.
    """
    rows = logs.withColumn("blk", F.floor(F.col("seq") / block))
    newest = rows.groupBy("blk").agg(F.max("ingest_ts").alias("newest"))
    so_far = F.max("newest").over(Window.orderBy("blk").rowsBetween(Window.unboundedPreceding, -1))
    in_block = F.max("ingest_ts").over(Window.partitionBy("blk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1))
    earlier = newest.select("blk", so_far.alias("earlier")).hint("merge")  # never broadcasts the logs
    return rows.withColumn("in_block", in_block).join(earlier, "blk").withColumn("newest_before", F.greatest("in_block", "earlier")).drop("blk", "in_block", "earlier")


def arrival_lag(logs: DataFrame, block: int = 1 << 16) -> DataFrame:
    """How late each record reached the topic, summarised per collector and UTC day.

    A record's lag is the newest ``ingest_ts`` among records at or before it in
    ``seq`` order, minus its own. The running maximum is computed without a
    global sort: ``seq`` is cut into fixed blocks, each block computes its own
    running maximum, and a small table of block maxima (one row per block) adds
    the maximum of all earlier blocks.
    """
    rows = logs.select("seq", "ingest_ts", "collector", F.floor(F.col("seq") / block).alias("blk"))
    in_block = rows.withColumn(
        "run_max",
        F.max("ingest_ts").over(
            Window.partitionBy("blk").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    block_max = rows.groupBy("blk").agg(F.max("ingest_ts").alias("bmax"))
    earlier = block_max.select(
        "blk",
        F.max("bmax").over(Window.orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)).alias("prev_max"),
    )
    lagged = in_block.join(earlier, "blk", "left").select(
        "collector",
        utc_date(F.col("ingest_ts")).alias("dt"),
        (
            epoch_ms(F.greatest(F.col("run_max"), F.coalesce(F.col("prev_max"), F.col("run_max"))))
            - epoch_ms(F.col("ingest_ts"))
        ).alias("lag_ms"),
    )
    return lagged.groupBy("collector", "dt").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lag_ms") > 0).alias("late_rows"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.count_if(F.col("lag_ms") > 90_000_000).alias("over_25h"),
    )
