"""Streaming jobs over the log topic and the change feed.

Sinks are made repeatable per micro-batch: ``foreachBatch`` writes batch ``N``
into its own folder with ``overwrite`` (see ``sources.sinks.KeyedTable``), so a
batch replayed after a crash replaces itself, and readers take the latest row
per key by a position from the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import alerts, cdc, intake, orders, sales, users
from shoplens.plans import jobs
from shoplens.session import input_tag, work_dir
from shoplens.sources.sinks import KeyedTable, MovingTable, PartTable, id_block, newest_rows, values_of
from shoplens.sources.tables import no_rows, spread_stream, stream_table

#: Allowed lateness of behaviour events for the alert windows.
ALERT_LATENESS = "10 minutes"
#: Version of the stateful plans. A checkpoint belongs to one version of a query;
#: bump this when a plan's state changes so default folders start fresh.
PLAN_VERSION = 6


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Start the query with its checkpoint; by default it processes the input at hand and ends."""
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def _run(writer, checkpoint: str, trigger: dict | None, result: Callable[[], DataFrame]) -> DataFrame | StreamingQuery:
    """Start the query with its checkpoint.

    By default the input at hand is processed and ``result()`` returned. With a
    repeating trigger, such as ``{"processingTime": "1 minute"}``, the running
    query is returned at once.
    """
    query = _start(writer, checkpoint, trigger)
    if trigger and not trigger.get("availableNow"):
        return query
    query.awaitTermination()
    return result()


def _paths(spark: SparkSession, out: str | None, name: str, root: str | DataFrame) -> tuple[str, str]:
    """Folders for tables and checkpoints; a job that reads a stream instead of a folder must be given ``out``."""
    if out is None and isinstance(root, DataFrame):
        raise ValueError("name the output folder of a job that reads a stream")
    base = out or work_dir(spark, f"{name}/v{PLAN_VERSION}/{input_tag(root)}")
    return f"{base}/data", f"{base}/checkpoints"


def stream_log_intake(
    spark: SparkSession, root: str | DataFrame, out: str | None = None, glob: str | None = None,
    files_per_batch: int | None = None, trigger: dict | None = None,
) -> DataFrame | StreamingQuery:
    """Stamp, route, quarantine and archive logs as they arrive; return the routed records."""
    data, ckpt = _paths(spark, out, "stream_log_intake", root)
    logs = stream_table(spark, root, "app_logs", glob, files_per_batch)
    routed_table = KeyedTable(f"{data}/routed", ["seq"], ["seq"], ["topic"])

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        routed_table.write_batch(intake.route(rows), batch_id)
        intake.rejects(rows).write.mode("overwrite").parquet(f"{data}/rejects/batch_id={batch_id}")
        archive = rows.select("seq", "ingest_ts", F.to_date("ingest_ts").alias("dt"), F.col("body").alias("line"))
        archive.write.mode("overwrite").partitionBy("dt").parquet(f"{data}/archive/batch_id={batch_id}")
        rows.unpersist()

    like = intake.route(no_rows(spark, "app_logs"))
    result = lambda: routed_table.latest(spark, like).select("seq", "ingest_ts", "dt", "topic", "record")
    return _run(logs.writeStream.foreachBatch(write), f"{ckpt}/intake", trigger, result)


def stream_daily_active_devices(
    spark: SparkSession, root: str | DataFrame, out: str | None = None, glob: str | None = None,
    files_per_batch: int | None = None, trigger: dict | None = None,
) -> DataFrame | StreamingQuery:
    """Keep the first-seen launch of each device and day; state for a day is dropped 25 hours after it starts.

    The watermark sits on the day itself (a column of the deduplication key), so
    a day's device set stays open through the whole next day for late launches
    and is then evicted. Rows are appended to a table partitioned by day through
    the file sink, whose log makes each micro-batch exactly-once.
    """
    data, ckpt = _paths(spark, out, "stream_daily_active_devices", root)
    launches = intake.launches(spread_stream(stream_table(spark, root, "app_logs", glob, files_per_batch), "app_logs"))
    firsts = (
        launches.withColumn("day", F.date_trunc("day", F.col("ingest_ts")))
        .withWatermark("day", "25 hours")
        .dropDuplicates(["day", "mid"])
        .select("log_date", "mid", "seq", F.unix_millis("ingest_ts").alias("ts"))
    )
    writer = firsts.writeStream.format("parquet").outputMode("append").partitionBy("log_date").option("path", data)
    result = lambda: spark.read.schema(firsts.schema).parquet(data).select("log_date", "mid", "seq", "ts")
    return _run(writer, f"{ckpt}/dau", trigger, result)


def stream_cdc_routing(
    spark: SparkSession, root: str | DataFrame, out: str | None = None, glob: str | None = None,
    files_per_batch: int | None = None, trigger: dict | None = None,
) -> DataFrame | StreamingQuery:
    """Route change entries as they arrive, however late; copies collapse in the keyed sink, the earliest arrival winning."""
    data, ckpt = _paths(spark, out, "stream_cdc_routing", root)
    table = KeyedTable(f"{data}/routed", ["entry_id", "pos"], ["arrival_rank"], ["topic"])

    routed = lambda rows: cdc.route(rows).withColumn("arrival_rank", -F.unix_micros("ingest_ts"))
    write = lambda batch, batch_id: table.write_batch(routed(batch), batch_id)

    feed = stream_table(spark, root, "change_feed", glob, files_per_batch)
    like = routed(no_rows(spark, "change_feed"))
    result = lambda: table.latest(spark, like).select("entry_id", "pos", "topic", "ingest_ts", "record")
    return _run(feed.writeStream.foreachBatch(write), f"{ckpt}/routing", trigger, result)


def stream_order_facts(
    spark: SparkSession, root: str | DataFrame, out: str | None = None, glob: str | None = None,
    files_per_batch: int | None = None, trigger: dict | None = None,
) -> DataFrame | StreamingQuery:
    """Upsert order facts by id per micro-batch, late entries included; bad orders go to a rejects folder."""
    data, ckpt = _paths(spark, out, "stream_order_facts", root)
    table = jobs.order_table(f"{data}/orders")

    facts = lambda rows: orders.facts(orders.valid(rows), with_position=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        table.write_batch(facts(batch), batch_id)
        orders.all_rejects(batch).write.mode("overwrite").parquet(f"{data}/rejects/batch_id={batch_id}")
        batch.unpersist()

    feed = cdc.of_table(stream_table(spark, root, "change_feed", glob, files_per_batch), "order_info", ["INSERT"])
    cols = ["id", "user_id", "order_status", "total_amount", "create_time", "create_date", "create_hour", "consignee_tel"]
    like = facts(no_rows(spark, "change_feed"))
    result = lambda: table.latest(spark, like).select(*cols)
    return _run(feed.writeStream.foreachBatch(write), f"{ckpt}/orders", trigger, result)


def stream_user_dimension(
    spark: SparkSession, root: str | DataFrame, out: str | None = None, glob: str | None = None,
    files_per_batch: int | None = None, trigger: dict | None = None,
) -> DataFrame | StreamingQuery:
    """Upsert user versions by id per micro-batch; the largest change-log position wins whatever the arrival order."""
    data, ckpt = _paths(spark, out, "stream_user_dimension", root)
    table = jobs.user_table(f"{data}/users")
    feed = stream_table(spark, root, "change_feed", glob, files_per_batch)
    write = lambda batch, batch_id: table.write_batch(users.versions(batch), batch_id)
    like = users.versions(no_rows(spark, "change_feed"))
    result = lambda: table.latest(spark, like).select(*users.USER_COLUMNS)
    return _run(feed.writeStream.foreachBatch(write), f"{ckpt}/users", trigger, result)


def stream_sale_detail(
    spark: SparkSession, root: str | DataFrame, out: str | None = None, glob: str | None = None,
    files_per_batch: int | None = None, trigger: dict | None = None,
) -> DataFrame | StreamingQuery:
    """Sale-detail rows from orders and lines that arrived within an hour of each other, whichever batch brought them.

    Orders, lines and user versions are stored by blocks of ids. Each
    micro-batch adds its own and works out the sales of every order it touched,
    by a new order, line or version of the buyer, from the blocks that hold
    them: what it reads does not grow with the tables, and an entry that the feed
    delivers late still meets its other half. A sale takes the buyer's latest
    version that had arrived by the sale's time, and is left out while there is
    none, as a live run must.
    """
    data, ckpt = _paths(spark, out, "stream_sale_detail", root)
    # Of copies of one entry, the earliest arrival counts.
    newest = ["entry_id", "pos", "arrival_rank"]
    arrival_rank = -F.unix_micros("ingest_ts")
    order_rows = PartTable(f"{data}/orders", "block")
    line_rows = MovingTable(f"{data}/lines", "block", newest)
    user_rows = PartTable(f"{data}/users", "block")
    buyers = PartTable(f"{data}/buyers", "buyer_block")
    table = jobs.sale_table(f"{data}/sales")

    of_feed = lambda feed: (
        orders.valid(feed).withColumns({"arrival_rank": arrival_rank, "block": id_block(F.col("id"))}),
        sales.line_versions(feed).filter(F.col("order_price").isNotNull() & F.col("order_id").isNotNull()),
        users.versions(feed).withColumn("block", id_block(F.col("id"))),
    )
    placed = lambda lines: newest_rows(lines.withColumns({"arrival_rank": arrival_rank, "block": id_block(F.col("order_id"))}), ["id"], newest)
    bought = lambda rows: rows.filter(F.col("user_id").isNotNull()).select(
        id_block(F.col("user_id")).alias("buyer_block"), "user_id", F.col("id").alias("order_id"), "block"
    )
    sale_rows = lambda matched, known: sales.wide_as_of(matched, known).select(*sales.SALE_COLUMNS, "sale_ts")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        new_orders, lines, new_users = (rows.persist() for rows in of_feed(batch))
        new_lines = placed(lines)
        order_rows.write(new_orders, batch_id)
        line_rows.write(new_lines, batch_id)
        user_rows.write(new_users, batch_id)
        buyers.write(bought(new_orders), batch_id)
        known_buyers = buyers.read(spark, bought(new_orders), values_of(new_users, "block"), upto=batch_id)
        of_buyers = known_buyers.join(new_users.select(F.col("id").alias("user_id")), "user_id", "left_semi").select("order_id", "block")
        touched = of_buyers.union(new_orders.select("id", "block")).union(new_lines.select("order_id", "block")).distinct().persist()
        blocks = values_of(touched, "block")
        wanted = touched.select("order_id")
        stored_orders = newest_rows(order_rows.read(spark, new_orders, blocks, upto=batch_id), ["id"], newest)
        stored_orders = stored_orders.join(wanted, F.col("id") == F.col("order_id"), "left_semi").persist()
        stored_lines = line_rows.read(spark, new_lines, blocks, upto=batch_id).join(wanted, "order_id", "left_semi")
        known = user_rows.read(spark, new_users, values_of(bought(stored_orders), "buyer_block"), upto=batch_id)
        matched = sales.interval_join(stored_lines, stored_orders)
        table.write_batch(sale_rows(matched, known).withColumn("run", F.lit(batch_id)), batch_id)
        for rows in (stored_orders, touched, new_orders, lines, new_users, batch):
            rows.unpersist()

    feed = cdc.row_changes(stream_table(spark, root, "change_feed", glob, files_per_batch))
    cols = ["order_detail_id", "order_id", "user_id", "user_gender", "user_age", "user_level", "sku_price", "sku_name", "dt"]
    no_orders, no_lines, no_users = of_feed(no_rows(spark, "change_feed"))
    like = sale_rows(sales.interval_join(no_lines, no_orders), no_users)
    result = lambda: table.latest(spark, like).select(*cols)
    return _run(feed.writeStream.foreachBatch(write), f"{ckpt}/sales", trigger, result)


def stream_coupon_alerts(
    spark: SparkSession, root: str | DataFrame, out: str | None = None, glob: str | None = None,
    files_per_batch: int | None = None, trigger: dict | None = None, lateness: str = ALERT_LATENESS,
) -> DataFrame | StreamingQuery:
    """Coupon-abuse alerts of a live log stream, each written once, when the watermark has passed its whole minute.

    The watermark is the newest receive time so far less the allowed
    ``lateness``. Each micro-batch adds its events to a table by day and then
    works out the alerts of the minutes that the watermark has newly passed,
    from the stored events near them: no window state is kept, and an event
    that comes after its minute is closed changes no written alert.

    After a bounded run the minutes that are still open are worked out for the
    returned rows as if no more logs came. They are not written, so a later run
    that brings more logs decides them.
    """
    data, ckpt = _paths(spark, out, "stream_coupon_alerts", root)
    allowed = spark.sql(f"SELECT unix_millis(timestamp_seconds(0) + INTERVAL {lateness})").first()[0]
    like = intake.behaviour(no_rows(spark, "app_logs")).withColumn("dt", F.to_date("ingest_ts"))
    events = PartTable(f"{data}/events")
    progress = KeyedTable(f"{data}/progress", ["newest"], ["newest"])
    table = KeyedTable(f"{data}/alerts", ["alert_id"], ["ts"])

    def near(first: int | None, end: int | None, upto: int | None = None) -> DataFrame:
        """Alerts of some minutes from the events on the days around them."""
        days = events.values(spark)
        if first is not None:
            earliest = dt.datetime.fromtimestamp(first * 60 - alerts.WINDOW_MS // 1000, dt.timezone.utc).date()
            days = {day for day in days if day >= str(earliest)}
        return alerts.alerts_of_minutes(events.read(spark, like, days, upto=upto), first, end)

    def reached(before: int | None = None):
        """Newest receive time and first open minute after the last micro-batch, or after the one before ``before``."""
        done = [i for i in progress.batch_ids(spark) if before is None or i < before]
        rows = progress.batch(spark, done[-1]) if done else None
        return None if rows is None else rows.first()

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        newest = batch.agg(F.max(F.unix_millis("ingest_ts"))).first()[0]
        events.write(intake.behaviour(batch).withColumn("dt", F.to_date("ingest_ts")), batch_id)
        batch.unpersist()
        last = reached(batch_id)
        if last is not None:
            newest = max(last.newest, newest or last.newest)
        if newest is not None:
            first, end = None if last is None else last.open_minute, (newest - allowed) // 60_000
            if first is None or end > first:
                table.write_batch(near(first, end, batch_id), batch_id)
            end = end if first is None else max(first, end)
            progress.write_batch(spark.createDataFrame([(newest, end)], "newest bigint, open_minute bigint"), batch_id)

    def result() -> DataFrame:
        last = reached()
        still_open = near(None if last is None else last.open_minute, None)
        return table.latest(spark, still_open).unionByName(still_open).select(*jobs.ALERT_COLUMNS)

    logs = spread_stream(stream_table(spark, root, "app_logs", glob, files_per_batch), "app_logs")
    return _run(logs.writeStream.foreachBatch(write), f"{ckpt}/alerts", trigger, result)
