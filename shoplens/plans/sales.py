"""The sale-detail wide table and its reconciliation reports over ``change_feed``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.time import ms_between
from shoplens.operators import baskets, cdc, orders, sales, users
from shoplens.sources.tables import read_table


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "change_feed")


def priced_lines(feed: DataFrame, shared: DataFrame | None = None) -> DataFrame:
    """Lines with a readable price, one per line id."""
    return orders.latest_by_id(sales.line_versions(feed, shared).filter(F.col("order_price").isNotNull()))


def sale_rows_of(feed: DataFrame, how: str = "inner") -> DataFrame:
    """Sale rows from a change feed, orders, lines and users taken from one deduplicated pass."""
    shared = cdc.routed_entries(feed)
    matched = sales.interval_join(priced_lines(feed, shared), orders.valid(feed, shared))
    return sales.wide(matched, users.latest(users.versions(feed, shared)), how)


def sale_rows(spark: SparkSession, root: str, how: str = "inner") -> DataFrame:
    """Sale rows with the arrival columns kept (``sale_ts``, ``user_first_seen``)."""
    return sale_rows_of(_feed(spark, root), how)


def sale_detail_wide(spark: SparkSession, root: str) -> DataFrame:
    """Lines joined to orders arriving within an hour, enriched with the buyer's current version."""
    return sale_rows(spark, root).select(*sales.SALE_COLUMNS)


def sale_detail_left(spark: SparkSession, root: str) -> DataFrame:
    """Like ``sale_detail_wide`` but sales of unknown buyers are kept with empty user fields."""
    cols = ["order_detail_id", "order_id", "user_id", "user_gender", "user_age", "user_level", "sku_price", "sku_name", "dt"]
    return sale_rows(spark, root, "left").select(*cols)


def order_line_interval_join(spark: SparkSession, root: str) -> DataFrame:
    """Lines matched to their order arriving at most one hour apart, with the gap."""
    feed = _feed(spark, root)
    matched = sales.interval_join(sales.lines(feed), orders.valid(feed))
    return matched.select(
        F.col("l_id").alias("order_detail_id"),
        F.col("l_order_id").alias("order_id"),
        F.col("o_ingest_ts").alias("order_ingest_ts"),
        F.col("l_ingest_ts").alias("line_ingest_ts"),
        sales.gap_ms(F.col("l_ingest_ts"), F.col("o_ingest_ts")).alias("gap_ms"),
    )


def order_line_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Every order id as matched, order-only or line-only, with no time bound."""
    feed = _feed(spark, root)
    lines = sales.lines(feed).filter(F.col("order_id").isNotNull())
    return sales.reconcile(orders.decoded(feed), lines)


def unmatched_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that never join their order, and why."""
    feed = _feed(spark, root)
    return sales.unmatched(sales.lines(feed), orders.valid(feed))


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders for which no line ever arrives."""
    feed = _feed(spark, root)
    line_orders = sales.line_images(feed).filter(F.col("order_id").isNotNull()).select(F.col("order_id").alias("id"))
    return orders.valid(feed).join(line_orders, "id", "left_anti").select("id", "create_date", "total_amount")


def late_user_sales_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose buyer's first version arrived after the sale: a live run misses them, a rerun has them."""
    rows = sale_rows(spark, root)
    late = rows.filter(F.col("user_first_seen") > F.col("sale_ts"))
    return late.select(
        "order_detail_id",
        "order_id",
        "user_id",
        "sale_ts",
        ms_between(F.col("user_first_seen"), F.col("sale_ts")).alias("user_lag_ms"),
    )


def skus_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of products bought in one order, and how much more often than by chance."""
    return baskets.bought_together(sale_rows(spark, root))


def line_records(spark: SparkSession, root: str) -> DataFrame:
    """Every inserted order-line image with a non-empty id, typed."""
    return sales.line_versions(_feed(spark, root)).select(
        "entry_id", "pos", "ingest_ts", "id", "order_id", "sku_id", "sku_name", "img_url", "order_price", "sku_num"
    )
