"""Payments against orders: what was received, what is missing, and orders whose payment time has run out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.json import blank_to_null, field_text
from shoplens.functions.numbers import money, money_sum
from shoplens.functions.time import parse_stamp
from shoplens.operators import cdc
from shoplens.operators.orders import PAID, latest_by_id

#: What is kept of an order's latest image, with its place in the change log.
IMAGE = ["user_id", "total_amount", "expire_time", "entry_id", "pos"]


def received(feed: DataFrame) -> DataFrame:
    """``id, order_id, amount`` of every payment, its latest image winning; an unreadable amount is null."""
    images = cdc.elements(cdc.of_table(feed, "payment_info", ["INSERT"]).select("entry_id", "rows"))
    text = lambda name: blank_to_null(field_text(F.col("obj"), name))
    rows = images.select("entry_id", "pos", text("id").alias("id"), text("order_id").alias("order_id"), money(text("total_amount")).alias("amount"))
    return latest_by_id(rows.filter("id IS NOT NULL AND order_id IS NOT NULL")).select("id", "order_id", "amount")


def order_states(feed: DataFrame) -> DataFrame:
    """One row per order id: fields and position of its latest valid image (null for none) and when it was first seen as paid.

    The latest image and the earliest time are the same however often an entry
    was delivered, so the feed is grouped once, by order, and not deduplicated before.
    """
    images = cdc.elements(cdc.of_table(feed, "order_info", ["INSERT", "UPDATE"]).select("entry_id", "execute_ts", "op", "rows"))
    text = lambda name: field_text(F.col("obj"), name)
    rows = images.select(
        "entry_id", "pos", "execute_ts", "op",
        blank_to_null(text("id")).alias("order_id"),
        blank_to_null(text("user_id")).alias("user_id"),
        money(text("total_amount")).alias("total_amount"),
        parse_stamp(text("create_time")).alias("create_time"),
        parse_stamp(text("expire_time")).alias("expire_time"),
        (text("order_status") == PAID).alias("paid"),
    ).filter("order_id IS NOT NULL")
    valid = (F.col("op") == "INSERT") & F.col("total_amount").isNotNull() & F.col("create_time").isNotNull()
    return rows.groupBy("order_id").agg(
        F.max_by(F.struct(*IMAGE), F.when(valid, F.struct("entry_id", "pos"))).alias("held"),
        F.min(F.when(F.col("paid"), F.col("execute_ts"))).alias("paid_at"),
    ).select("order_id", "held.*", "paid_at")


def latest_states(states: DataFrame) -> DataFrame:
    """``order_states`` of several parts of the feed put together."""
    newest = F.max_by(F.struct(*IMAGE), F.struct("entry_id", "pos")).alias("held")
    return states.groupBy("order_id").agg(newest, F.min("paid_at").alias("paid_at")).select("order_id", "held.*", "paid_at")


def overdue(states: DataFrame, now_ms: int) -> DataFrame:
    """Orders whose payment time ended before a time (in epoch ms) and that were not paid by then."""
    ended = F.unix_millis("expire_time") < now_ms
    late = states.filter(ended & (F.col("paid_at").isNull() | (F.col("paid_at") > F.col("expire_time"))))
    return late.select("order_id", "user_id", "total_amount", "expire_time", "paid_at")


def reconcile(feed: DataFrame) -> DataFrame:
    """Every order id with a valid order or a payment, and the first finding that holds.

    ``no_order``: paid for without a valid order; ``open``: not paid and not marked
    as paid; ``payment_missing``: marked as paid without a payment; ``amount_differs``:
    the payments do not add up to the order's amount; ``not_marked``: paid for, but
    not marked as paid; else ``ok``.
    """
    paid = received(feed).groupBy("order_id").agg(F.count("*").alias("payments"), F.sum("amount").alias("exact"), money_sum(F.col("amount")).alias("paid_amount"))
    both = order_states(feed).join(paid, "order_id", "full_outer").filter("total_amount IS NOT NULL OR payments IS NOT NULL")
    marked, amount = F.col("paid_at").isNotNull(), F.col("total_amount")
    finding = (
        F.when(amount.isNull(), "no_order")
        .when(F.col("payments").isNull(), F.when(marked, "payment_missing").otherwise("open"))
        .when(~amount.eqNullSafe(F.coalesce("exact", F.lit(0))), "amount_differs")
        .when(~marked, "not_marked")
        .otherwise("ok")
    )
    return both.select(
        "order_id",
        amount.cast("double").alias("order_amount"),
        F.coalesce("payments", F.lit(0)).alias("payments"),
        F.coalesce("paid_amount", F.lit(0.0)).alias("paid_amount"),
        marked.alias("marked_paid"),
        finding.alias("finding"),
    )
