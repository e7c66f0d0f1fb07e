"""The dashboard's figures: headline totals, hourly series against the day before, the day snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numbers import MONEY
from shoplens.operators import activity, orders

#: Headline figures of the dashboard in display order: (seq, id, display name).
KPI_TILES = [(1, "dau", "新增日活"), (2, "new_mid", "新增设备"), (3, "order_amount", "交易额")]

METRICS = ("dau", "order_amount")


def kpi_totals(day_launches: DataFrame, all_launches: DataFrame, valid_orders: DataFrame, day: dt.date) -> DataFrame:
    """Three rows ``seq, id, name, value``: active devices, new devices and order amount of the day."""
    dau = activity.dau_total(day_launches, day).select(F.col("dau").cast("double").alias("value"))
    new = activity.new_devices_on(all_launches, day).select(F.col("new_devices").cast("double").alias("value"))
    amount = orders.amount_on(valid_orders, day).select(F.col("order_amount").alias("value"))
    parts = None
    for (seq, key, name), frame in zip(KPI_TILES, [dau, new, amount]):
        part = frame.select(F.lit(seq).alias("seq"), F.lit(key).alias("id"), F.lit(name).alias("name"), "value")
        parts = part if parts is None else parts.unionByName(part)
    return parts.orderBy("seq")


def hour_maps(by_hour: DataFrame) -> DataFrame:
    """One row of two sparse maps, hour -> value, from rows ``hour, today, yesterday`` (null for no data)."""
    entries = {
        c: F.map_from_entries(F.collect_list(F.when(F.col(c).isNotNull(), F.struct("hour", F.col(c).cast("double")))))
        for c in ("today", "yesterday")
    }
    return by_hour.agg(*[v.alias(k) for k, v in entries.items()])


def hourly_vs_yesterday(metric: str, launches_two_days: DataFrame, valid_orders: DataFrame, day: dt.date) -> DataFrame:
    """Hourly values of a metric for the day and the day before, as maps keeping only hours with data."""
    before = day - dt.timedelta(days=1)
    if metric == "dau":
        firsts = activity.first_launches(launches_two_days.filter(F.col("log_date").isin(F.lit(day), F.lit(before))))
        by_hour = firsts.groupBy(F.col("log_hour").alias("hour")).agg(
            F.nullif(F.count_if(F.col("log_date") == F.lit(day)), F.lit(0)).alias("today"),
            F.nullif(F.count_if(F.col("log_date") == F.lit(before)), F.lit(0)).alias("yesterday"),
        )
    elif metric == "order_amount":
        by_hour = (
            valid_orders.filter(F.col("create_date").isin(F.lit(day), F.lit(before)))
            .groupBy(F.col("create_hour").alias("hour"))
            .agg(
                F.sum(F.when(F.col("create_date") == F.lit(day), F.col("total_amount"))).alias("today"),
                F.sum(F.when(F.col("create_date") == F.lit(before), F.col("total_amount"))).alias("yesterday"),
            )
        )
    else:
        raise ValueError(f"unknown metric {metric!r}; expected one of {', '.join(METRICS)}")
    return hour_maps(by_hour)


def day_snapshot(
    launches_two_days: DataFrame, all_launches: DataFrame, valid_orders: DataFrame, day: dt.date
) -> DataFrame:
    """24 rows: hourly DAU and order amount for the day and the day before, with the three headline
    figures repeated on every row.

    Day totals are window sums over the 24 hourly rows (the hours sum to the
    day), and the whole-table new-device count is a one-row aggregate stacked
    under the hours and spread by a window, so no join multiplies rows.
    """
    before = day - dt.timedelta(days=1)
    dau = activity.hourly_vs_day_before(launches_two_days, day).select(
        F.col("log_hour").alias("hour"), F.col("today").alias("dau_today"), F.col("yesterday").alias("dau_yesterday")
    )
    amounts = (
        valid_orders.filter(F.col("create_date").isin(F.lit(day), F.lit(before)))
        .groupBy(F.col("create_hour").alias("hour"))
        .agg(
            F.sum(F.when(F.col("create_date") == F.lit(day), F.col("total_amount"))).alias("amount_today"),
            F.sum(F.when(F.col("create_date") == F.lit(before), F.col("total_amount"))).alias("amount_yesterday"),
        )
    )
    zero = F.lit(0).cast(MONEY)
    hours = dau.join(F.broadcast(amounts), "hour", "left").select(
        "hour",
        "dau_today",
        "dau_yesterday",
        F.coalesce("amount_today", zero).alias("amount_today"),
        F.coalesce("amount_yesterday", zero).alias("amount_yesterday"),
    )
    new = activity.new_devices_on(all_launches, day)
    stacked = hours.unionByName(new, allowMissingColumns=True)
    everything = Window.partitionBy()
    return (
        stacked.select(
            "hour",
            "dau_today",
            "dau_yesterday",
            F.col("amount_today").cast("double").alias("amount_today"),
            F.col("amount_yesterday").cast("double").alias("amount_yesterday"),
            F.sum("dau_today").over(everything).cast("bigint").alias("dau_total"),
            F.max("new_devices").over(everything).alias("new_devices"),
            F.sum("amount_today").over(everything).cast("double").alias("order_total"),
        )
        .filter(F.col("hour").isNotNull())
        .orderBy("hour")
    )
