"""The live dashboard: launch and order tables kept current from both feeds, and the hourly figures read from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import cdc
from shoplens.plans.stored import DayTables
from shoplens.sources.tables import spread_stream, stream_table
from shoplens.streaming.jobs import _paths, _start


def stream_dashboard_hourly(
    spark: SparkSession, root: str, out: str | None = None, glob: str | None = None, files_per_batch: int | None = None,
    trigger: dict | None = None, logs: str | DataFrame | None = None, feed: str | DataFrame | None = None,
) -> DataFrame | list[StreamingQuery]:
    """Keep the day tables current from both running feeds and return every day's hourly figures from them.

    The feeds run as two queries with a checkpoint each, so neither waits for
    the other. ``logs`` and ``feed`` name a landing folder of their own or any
    stream with the declared columns; by default both come from ``root``. With a
    repeating trigger the two running queries are returned; meanwhile
    ``plans.stored.DayTables(f"{out}/data").hourly(spark)`` has today's figures.
    """
    data, ckpt = _paths(spark, out, "stream_dashboard_hourly", root)
    tables = DayTables(data)
    received = spread_stream(stream_table(spark, root if logs is None else logs, "app_logs", glob, files_per_batch), "app_logs")
    changes = cdc.of_table(stream_table(spark, root if feed is None else feed, "change_feed", glob, files_per_batch), "order_info", ["INSERT"])
    running = [
        _start(received.writeStream.foreachBatch(tables.add_logs), f"{ckpt}/logs", trigger),
        _start(changes.writeStream.foreachBatch(tables.add_feed), f"{ckpt}/feed", trigger),
    ]
    if trigger and not trigger.get("availableNow"):
        return running
    for query in running:
        query.awaitTermination()
    return tables.hourly(spark, every_day=True)
