"""Whole jobs: read the raw tables, compute, write the output tables, and return what a reader sees.

Each job takes ``out``, the folder it owns; by default a folder named for the job
under the session's shared checkpoint folder (``shoplens.session.work_dir``).
Every write is repeatable: day-partitioned tables replace only the days they
hold, keyed tables replace only their own batch folder, so rerunning a job
leaves its tables unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.json import field_text, with_object
from shoplens.operators import activity, alerts, baskets, cdc, history, intake, orders, sales, users
from shoplens.plans.sales import sale_rows_of
from shoplens.session import input_tag, work_dir
from shoplens.sources.sinks import KeyedTable, PartTable, overwrite_partitions
from shoplens.sources.tables import no_rows, read_table

#: Version of the jobs' output layout and rules; default folders of another version are never mixed in.
JOB_VERSION = 5
#: A keyed table is compacted once this many batches have gathered; each batch holds changed rows only.
COMPACT_AFTER = 8


def _out(spark: SparkSession, out: str | None, name: str, root: str) -> str:
    """The job's output folder: ``out``, or a folder for this job, version and input under the work folder."""
    return out or work_dir(spark, f"{name}/v{JOB_VERSION}/{input_tag(root)}")


def daily_active_devices_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the DAU table partitioned by ``log_date`` and return it as read back."""
    path = _out(spark, out, "daily_active_devices", root)
    table = activity.daily_active_devices(intake.launches(read_table(spark, root, "app_logs")))
    overwrite_partitions(table, path, ["log_date"])
    cols = ["log_date", "mid", "uid", "appid", "area", "os", "ch", "type", "vs", "log_hour", "ts"]
    return spark.read.parquet(path).select(*cols)


def log_archive_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Archive every raw body unchanged, one folder per UTC day of receipt; return the archive."""
    path = _out(spark, out, "log_archive", root)
    rows = read_table(spark, root, "app_logs").select(
        "seq", "ingest_ts", F.to_date("ingest_ts").alias("dt"), F.col("body").alias("line")
    )
    overwrite_partitions(rows, path, ["dt"])
    return spark.read.parquet(path).select("seq", "ingest_ts", "dt", "line")


def log_intake_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stamp, route, quarantine and archive the received logs; return the routed records.

    Routed records and rejects leave in one pass, as one table partitioned by
    ``topic`` ('start', 'event' or 'rejects') and day; the raw archive is a
    second table partitioned by day.
    """
    path = _out(spark, out, "log_intake", root)
    logs = read_table(spark, root, "app_logs")
    with_obj = intake.with_object(logs)
    ok = F.col("obj").isNotNull()
    routed = with_obj.select(
        "seq",
        "ingest_ts",
        F.to_date("ingest_ts").alias("dt"),
        F.when(ok, intake.topic_of(F.col("obj"))).otherwise(F.lit("rejects")).alias("topic"),
        F.when(ok, intake.stamped_record(F.col("obj"), F.col("ingest_ts"))).otherwise(F.col("body")).alias("record"),
        "collector",
    )
    overwrite_partitions(routed, f"{path}/topics", ["topic", "dt"])
    log_archive_job(spark, root, f"{path}/archive")
    back = spark.read.parquet(f"{path}/topics")
    return back.filter(F.col("topic") != "rejects").select("seq", "ingest_ts", "dt", "topic", "record")


def cdc_routing_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Route the change feed to one folder per topic; return the routed records."""
    path = _out(spark, out, "cdc_routing", root)
    overwrite_partitions(cdc.route(read_table(spark, root, "change_feed")), path, ["topic"])
    return spark.read.parquet(path).select("entry_id", "pos", "topic", "ingest_ts", "record")


def order_table(path: str) -> KeyedTable:
    """Order facts keyed by id, versions ordered by change-log position, partitioned by creation day."""
    return KeyedTable(path, ["id"], ["entry_id", "pos"], ["create_date"])


def order_facts_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert valid orders by id into a table partitioned by ``create_date``; bad orders go to rejects."""
    path = _out(spark, out, "order_facts", root)
    feed = read_table(spark, root, "change_feed")
    table = order_table(f"{path}/orders")
    facts = orders.facts(orders.valid(feed), with_position=True)
    table.upsert(facts)
    table.compact(spark, COMPACT_AFTER)
    orders.all_rejects(feed).write.mode("overwrite").parquet(f"{path}/rejects")
    return table.latest(spark, facts).select(*orders.ORDER_FIELDS, "create_date", "create_hour")


def user_table(path: str) -> KeyedTable:
    """User versions keyed by id, ordered by change-log position."""
    return KeyedTable(path, ["id"], ["entry_id", "pos"])


def user_dimension_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep the type-1 user table: upsert the latest user versions by id, return one row per id."""
    path = _out(spark, out, "user_dimension", root)
    table = user_table(f"{path}/users")
    versions = users.versions(read_table(spark, root, "change_feed"))
    table.upsert(versions)
    table.compact(spark, COMPACT_AFTER)
    return table.latest(spark, versions).select(*users.USER_COLUMNS)


def sale_table(path: str) -> KeyedTable:
    """Sale rows keyed by line id, partitioned by sale day; the later arrival wins, then the later ``run``."""
    return KeyedTable(path, ["order_detail_id"], ["sale_ts", "run"], ["dt"])


def sale_day_table(path: str) -> KeyedTable:
    """Sale rows by day and line id, so that a day is read alone; a line whose order changed its day is marked as moved."""
    return KeyedTable(path, ["dt", "order_detail_id"], ["sale_ts", "run"], ["dt"])


def sale_detail_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the sale-detail wide table and upsert it by line id into day partitions.

    Lines that cannot be read go to a rejects folder instead of the table.
    """
    path = _out(spark, out, "sale_detail", root)
    feed = read_table(spark, root, "change_feed")
    table = sale_day_table(f"{path}/sales")
    run = table.next_batch_id(spark)
    rows = sale_rows_of(feed).select(*sales.SALE_COLUMNS, "quantity", "sale_ts", F.lit(False).alias("moved"), F.lit(run).alias("run"))
    stored = table.latest(spark)
    if stored is not None:
        held = stored.filter("NOT moved")
        day, since = F.col("new_dt"), F.col("new_ts")
        both = held.join(rows.select("order_detail_id", F.col("dt").alias("new_dt"), F.col("sale_ts").alias("new_ts")), "order_detail_id")
        moved = both.filter((day != F.col("dt")) & (since >= F.col("sale_ts"))).withColumns({"moved": F.lit(True), "sale_ts": since, "run": F.lit(run)})
        older = both.filter((day != F.col("dt")) & (since < F.col("sale_ts"))).select("order_detail_id", day.alias("dt"))
        rows = rows.join(older, ["order_detail_id", "dt"], "left_anti").select(*rows.columns).unionByName(moved.drop("new_dt", "new_ts"))
    table.upsert(rows, ["run"], stored, run)
    table.compact(spark, COMPACT_AFTER)
    sales.line_rejects(feed).write.mode("overwrite").parquet(f"{path}/rejects")
    return stored_sales(spark, path, rows).select(*sales.SALE_COLUMNS)


def stored_sales(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """The sale table that ``sale_detail_job`` keeps under ``path``; filters on ``dt`` read those days only."""
    return sale_day_table(f"{path}/sales").latest(spark, like).filter("NOT moved")


def sku_sales_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bring the sale table up to date, then the sales per product and day, of which only days with changes are redone."""
    path = _out(spark, out, "sku_sales", root)
    sale_detail_job(spark, root, path)
    table, daily = sale_day_table(f"{path}/sales"), KeyedTable(f"{path}/daily", ["dt", "sku_id"], ["run"], ["dt"])
    done, run = max(daily.batch_ids(spark), default=-1), table.batch_ids(spark)[-1]
    changes = [table.batch(spark, i) for i in range(done + 1, run + 1)]
    days = {row.dt for rows in changes if rows is not None for row in rows.select("dt").distinct().collect()}
    columns = ["dt", "sku_id", "lines", "units", "amount", "flash_share"]
    sold = baskets.sold_daily(stored_sales(spark, path, _no_sales(spark)).filter(F.col("dt").isin(days)))
    # A product whose only sale moved to another day leaves a row without lines.
    stored = daily.latest(spark)
    if stored is not None:
        gone = stored.filter(F.col("dt").isin(days)).select("dt", "sku_id").subtract(sold.select("dt", "sku_id"))
        sold = sold.unionByName(gone.withColumn("lines", F.lit(0).cast("bigint")), allowMissingColumns=True)
    daily.write_batch(sold.withColumn("run", F.lit(run)), run)
    return daily.latest(spark, sold.withColumn("run", F.lit(run))).filter("lines > 0").select(*columns)


def _no_sales(spark: SparkSession) -> DataFrame:
    none = sale_rows_of(no_rows(spark, "change_feed"))
    return none.select(*sales.SALE_COLUMNS, "quantity", "sale_ts", F.lit(False).alias("moved"), F.lit(0).alias("run"))


def row_history_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the history of all shop table rows, one folder per table, and return it."""
    path = _out(spark, out, "row_history", root)
    found = history.row_history(read_table(spark, root, "change_feed"))
    overwrite_partitions(found, path, ["table_name"])
    return stored_history(spark, path, found)


def stored_history(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """The history that ``row_history_job`` keeps under ``path``; ``operators.history.as_of`` reads a table's past state from it."""
    schema = (like or history.row_history(no_rows(spark, "change_feed"))).schema
    return spark.read.schema(schema).parquet(path).select(*schema.names)


ALERT_COLUMNS = ["alert_id", "mid", "uids", "item_ids", "events", "ts"]


def alert_table(path: str) -> KeyedTable:
    """Coupon alerts by day of window end and alert id; the later run wins, and may withdraw an alert."""
    return KeyedTable(path, ["dt", "alert_id"], ["run"], ["dt"])


def _with_day(found: DataFrame) -> DataFrame:
    return found.withColumn("dt", F.to_date(F.timestamp_millis("ts")))


def coupon_alerts_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Take in the behaviour events of new logs and bring the coupon-abuse alerts they touch up to date.

    ``root`` may hold all logs or just the next slice: events are kept in a
    table by day, so windows that reach back into earlier slices are whole.
    Alerts of each device and day with new events are worked out again, those
    that a late click disproves are withdrawn, and all others stay untouched.
    """
    path = _out(spark, out, "coupon_alerts", root)
    events, table = PartTable(f"{path}/events"), alert_table(f"{path}/alerts")
    received = intake.behaviour(read_table(spark, root, "app_logs")).withColumn("dt", F.to_date("ingest_ts"))
    done = max(table.batch_ids(spark), default=-1)
    run = max(events.next_batch_id(spark), done + 1)
    if run:
        received = received.join(events.read(spark, received).select("dt", "seq"), ["dt", "seq"], "left_anti")
    events.write(received, run)
    # Also holds the events of a run that ended before it wrote its alerts.
    new = events.read(spark, received, after=done)

    late = F.col("ingest_ts") + F.expr(f"INTERVAL {alerts.WINDOW_MS // 1000} SECONDS")
    touched = new.select("mid", F.explode(F.array_distinct(F.array(F.to_date("ingest_ts"), F.to_date(late)))).alias("dt")).distinct()
    if done < 0:
        found = _with_day(alerts.alerts(new))
        stored = None
    else:
        days = {row.dt for row in touched.select("dt").distinct().collect()}
        around = {str(day - dt.timedelta(days=before)) for day in days for before in (0, 1)}
        near = events.read(spark, received, around).join(touched.select("mid").distinct(), "mid", "left_semi")
        found = _with_day(alerts.alerts(near)).join(touched, ["mid", "dt"], "left_semi")
        stored = table.latest(spark).filter(F.col("dt").isin(days)).join(touched, ["mid", "dt"], "left_semi")
    rows = found.withColumn("withdrawn", F.lit(False))
    if stored is not None:
        gone = stored.join(found.select("dt", "alert_id"), ["dt", "alert_id"], "left_anti").withColumn("withdrawn", F.lit(True))
        rows = rows.unionByName(gone.drop("run"))
    table.upsert(rows.withColumn("run", F.lit(run)), ["run"], stored, run)
    table.compact(spark, COMPACT_AFTER)
    like = rows.withColumn("run", F.lit(run))
    return table.latest(spark, like).filter(~F.col("withdrawn")).select(*ALERT_COLUMNS)


def routed_table(path: str) -> KeyedTable:
    """Routed change records keyed by topic and row id, the largest change-log position winning."""
    return KeyedTable(path, ["topic", "id"], ["entry_id", "pos"])


def keyed_upsert_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply routed change records to keyed tables one arrival day at a time, the first day twice.

    Each UTC day of arrival is one write batch, so versions of one key land in
    different batches; the first day is then written again, as a retried batch
    would be. Then the table is compacted to the latest row per key. The result
    is one row per (topic, id) with the number of distinct records seen for it,
    which neither the split nor the retry changes.
    """
    path = _out(spark, out, "keyed_upsert", root)
    routed = with_object(cdc.route(read_table(spark, root, "change_feed")), "record")
    keyed = routed.select(
        "topic",
        field_text(F.col("obj"), "id").alias("id"),
        "entry_id",
        "pos",
        "record",
        F.datediff(F.to_date("ingest_ts"), F.lit("1970-01-01").cast("date")).alias("day_no"),
    ).filter(F.length("id") > 0)
    table = routed_table(f"{path}/records")
    table.write_batches(keyed, "day_no")
    first_day = keyed.agg(F.min("day_no")).first()[0]
    if first_day is not None:
        table.write_batch(keyed.filter(F.col("day_no") == first_day).drop("day_no"), first_day)
    else:
        return keyed.select("topic", "id", "entry_id", "pos", "record", F.lit(0).cast("bigint").alias("versions"))
    table.compact_history(spark)
    counts = table.history(spark).groupBy("topic", "id").agg(F.count_distinct("entry_id", "pos").alias("versions"))
    return table.latest(spark).join(counts, ["topic", "id"]).select("topic", "id", "entry_id", "pos", "record", "versions")
