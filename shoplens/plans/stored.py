"""Tables by day, and the figures that are read from them.

A report opens only the folders of the day it is about, however long the tables
have grown, and no log or feed entry is parsed again. ``orders_by_day`` and
``sales_by_day`` are written when a report first asks for them after the feed
has changed; ``DayTables`` are kept current batch by batch from running feeds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.numbers import money_sum
from shoplens.functions.time import as_date
from shoplens.operators import activity, intake, orders, sales
from shoplens.plans.sales import sale_rows_of
from shoplens.session import input_tag, work_dir
from shoplens.sources.sinks import MovingTable, PartTable, written_once
from shoplens.sources.tables import no_rows, read_table, table_state

#: Version of the columns and rules of the tables by day; those of another version are never read.
DAYS_VERSION = 1


def _by_day(spark: SparkSession, root: str, name: str, rows: DataFrame, day: str) -> DataFrame:
    state = table_state(spark, root, "change_feed")
    return written_once(rows, work_dir(spark, f"{name}/v{DAYS_VERSION}/{input_tag(root)}/{state}"), day)


def orders_by_day(spark: SparkSession, root: str) -> DataFrame:
    """What reports need of every valid order, from a table partitioned by ``create_date``."""
    rows = orders.valid(read_table(spark, root, "change_feed"))
    columns = ["id", "province_id", "total_amount", "create_hour", "create_date"]
    return _by_day(spark, root, "orders_by_day", rows.select(*columns), "create_date")


def sales_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The sale-detail wide table, partitioned by ``dt``."""
    rows = sale_rows_of(read_table(spark, root, "change_feed")).select(*sales.SALE_COLUMNS)
    return _by_day(spark, root, "sales_by_day", rows, "dt")


class DayTables:
    """First launches and valid orders in tables partitioned by their UTC day."""

    def __init__(self, path: str):
        self.launches = PartTable(f"{path}/launches")
        self.orders = MovingTable(f"{path}/orders", "dt", ["entry_id", "pos"])

    def add_logs(self, logs: DataFrame, batch_id: int) -> None:
        """Store the earliest launch in the batch of each device and day."""
        self.launches.write(self._launches(logs), batch_id)

    @staticmethod
    def _launches(logs: DataFrame) -> DataFrame:
        firsts = activity.first_launches(intake.launches(logs))
        return firsts.select(F.col("log_date").alias("dt"), "mid", "ingest_ts", "seq", F.col("log_hour").alias("hour"))

    @staticmethod
    def _orders(feed: DataFrame) -> DataFrame:
        return orders.valid(feed).select(
            F.col("create_date").alias("dt"), "id", F.col("create_hour").alias("hour"), "total_amount", "entry_id", "pos"
        )

    def add_feed(self, feed: DataFrame, batch_id: int) -> None:
        """Store the newest version of each order in the batch under its day."""
        self.orders.write(self._orders(feed), batch_id)

    def hourly(self, spark: SparkSession, day: str | dt.date | None = None, every_day: bool = False) -> DataFrame:
        """``dt, hour, active_devices, orders, order_amount`` of the hours with any, for one day: by default today in UTC.

        Devices count in the hour of their first launch of the day.
        """
        day = as_date(day or dt.datetime.now(dt.timezone.utc).date())
        values, wanted = (None, F.lit(True)) if every_day else ({str(day)}, F.col("dt") == F.lit(day))
        logs, feed = (no_rows(spark, name) for name in ("app_logs", "change_feed"))
        launches = self.launches.read(spark, self._launches(logs), values).filter(wanted)
        firsts = launches.groupBy("dt", "mid").agg(F.min(F.struct("ingest_ts", "seq", "hour")).alias("first"))
        active = firsts.groupBy("dt", F.col("first.hour").alias("hour")).agg(F.count("*").alias("active_devices"))
        held = self.orders.read(spark, self._orders(feed), values).filter(wanted)
        sold = held.groupBy("dt", "hour").agg(F.count("*").alias("orders"), money_sum(F.col("total_amount")).alias("order_amount"))
        return active.join(sold, ["dt", "hour"], "full_outer").fillna(0).select("dt", "hour", "active_devices", "orders", "order_amount")
