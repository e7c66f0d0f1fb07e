"""Live report of orders that were not paid in time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import payments
from shoplens.sources.sinks import KeyedTable, PartTable, id_block, newest_rows, values_of
from shoplens.sources.tables import no_rows, stream_table
from shoplens.streaming.jobs import _paths, _run

COLUMNS = ["order_id", "user_id", "total_amount", "expire_time", "paid_at"]


def stream_unpaid_orders(
    spark: SparkSession, root: str | DataFrame, out: str | None = None, glob: str | None = None,
    files_per_batch: int | None = None, trigger: dict | None = None,
) -> DataFrame | StreamingQuery:
    """Report orders as soon as their payment time has run out, so that their stock can be released.

    The newest arrival time in the feed is the clock. Each micro-batch looks at
    the orders that it changed and at those whose time ran out since the last
    one; the latter come from a table by hour of expiry, so no order needs
    another record to be reported and none is looked at again and again. A
    payment made in time but delivered late withdraws the report. Orders are
    stored by blocks of ids, of which a batch reads those it needs.
    """
    data, ckpt = _paths(spark, out, "stream_unpaid_orders", root)
    states, due = PartTable(f"{data}/orders", "block"), PartTable(f"{data}/due", "hour")
    reports, progress = PartTable(f"{data}/reports", "block"), KeyedTable(f"{data}/progress", ["newest"], ["newest"])

    in_blocks = lambda rows: rows.withColumn("block", id_block(F.col("order_id")))
    expiries = lambda rows: rows.filter("expire_time IS NOT NULL").select(
        "order_id", "block", "expire_time", F.date_format("expire_time", "yyyy-MM-dd-HH").alias("hour")
    )
    no_states = in_blocks(payments.order_states(no_rows(spark, "change_feed")))
    no_reports = in_blocks(payments.overdue(no_states, 0)).withColumns({"withdrawn": F.lit(False), "run": F.lit(0).cast("bigint")})
    newest_reports = lambda rows: newest_rows(rows, ["order_id"], ["run"]).filter("NOT withdrawn")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        before = [i for i in progress.batch_ids(spark) if i < batch_id]
        last = progress.batch(spark, before[-1]).first().newest if before else None
        now = batch.agg(F.max(F.unix_millis("ingest_ts"))).first()[0]
        now = max((ms for ms in (last, now) if ms is not None), default=None)
        if now is None:
            batch.unpersist()
            return
        new = in_blocks(payments.order_states(batch)).persist()
        states.write(new, batch_id)
        due.write(expiries(new), batch_id)
        ended = F.unix_millis("expire_time") < now
        if last is not None:
            ended &= F.unix_millis("expire_time") >= last
        first_hour, last_hour = (None if ms is None else _hour(ms) for ms in (last, now))
        hours = {h for h in due.values(spark) if h <= last_hour and (first_hour is None or h >= first_hour)}
        ran_out = due.read(spark, expiries(no_states), hours, upto=batch_id).filter(ended)
        touched = new.select("order_id", "block").union(ran_out.select("order_id", "block")).distinct().persist()
        blocks = values_of(touched, "block")
        known = payments.latest_states(states.read(spark, no_states, blocks, upto=batch_id).join(touched, ["order_id", "block"], "left_semi"))
        late = in_blocks(payments.overdue(known, now)).withColumn("withdrawn", F.lit(False)).persist()
        held = newest_reports(reports.read(spark, no_reports, blocks, upto=batch_id - 1)).join(touched, ["order_id", "block"], "left_semi")
        gone = held.drop("run").join(late, "order_id", "left_anti").withColumn("withdrawn", F.lit(True))
        reports.write(late.unionByName(gone).withColumn("run", F.lit(batch_id).cast("bigint")), batch_id)
        progress.write_batch(spark.createDataFrame([(now,)], "newest bigint"), batch_id)
        for rows in (late, touched, new, batch):
            rows.unpersist()

    feed = stream_table(spark, root, "change_feed", glob, files_per_batch)
    result = lambda: newest_reports(reports.read(spark, no_reports)).select(*COLUMNS)
    return _run(feed.writeStream.foreachBatch(write), f"{ckpt}/unpaid", trigger, result)


def _hour(ms: int) -> str:
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).strftime("%Y-%m-%d-%H")
