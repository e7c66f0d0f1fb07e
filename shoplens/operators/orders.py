"""Order facts from inserted ``order_info`` after-images.

All values in an after-image are strings and a SQL null is an empty string, so
every field is read as text and then converted with a ``try_`` function: a bad
amount or time makes a row invalid instead of failing the task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.json import blank_to_null, field_text
from shoplens.functions.numbers import MONEY, money, money_sum
from shoplens.functions.text import mask_phone
from shoplens.functions.time import hour2, parse_stamp, utc_date
from shoplens.operators import cdc
from shoplens.operators.activity import fill_hours

ORDER_FIELDS = [
    "id",
    "province_id",
    "consignee",
    "order_comment",
    "consignee_tel",
    "order_status",
    "payment_way",
    "user_id",
    "img_url",
    "total_amount",
    "expire_time",
    "delivery_address",
    "create_time",
    "operate_time",
    "tracking_no",
    "parent_order_id",
    "out_trade_no",
    "trade_body",
]
#: Values of ``order_status``.
PAID, SHIPPED = "1002", "1004"
TEXT_FIELDS = [f for f in ORDER_FIELDS if f not in ("total_amount", "create_time")]


def order_elements(feed: DataFrame, shared: DataFrame | None = None) -> DataFrame:
    """Parsed after-images of inserted orders: ``entry_id, pos, ingest_ts, record, obj``."""
    kept = cdc.table_entries(feed, "order_info", ["INSERT"], shared).drop("op")
    return cdc.elements(kept).filter(F.col("obj").isNotNull())


def decode(elements: DataFrame) -> DataFrame:
    """Typed orders with raw-text checks: every order field plus ``amount_text``, ``time_text``."""
    obj = F.col("obj")
    texts = [blank_to_null(field_text(obj, f)).alias(f) for f in TEXT_FIELDS]
    return elements.select(
        "entry_id",
        F.col("pos").cast("int").alias("pos"),
        "ingest_ts",
        "record",
        *texts,
        field_text(obj, "total_amount").alias("amount_text"),
        field_text(obj, "create_time").alias("time_text"),
    ).select(
        "*",
        money(F.col("amount_text")).alias("total_amount"),
        parse_stamp(F.col("time_text")).alias("create_time"),
    )


def decoded(feed: DataFrame, shared: DataFrame | None = None) -> DataFrame:
    """Inserted orders with a non-empty id, typed; amount and time may be null."""
    return decode(order_elements(feed, shared)).filter(F.col("id").isNotNull())


def latest_by_id(rows: DataFrame, key: str = "id") -> DataFrame:
    """One row per key: the one with the largest ``(entry_id, pos)``, found by a map-side combined max."""
    others = [c for c in rows.columns if c != key]
    return rows.groupBy(key).agg(F.max_by(F.struct(*others), F.struct("entry_id", "pos")).alias("r")).select(
        key, "r.*"
    )


def valid(feed: DataFrame, shared: DataFrame | None = None) -> DataFrame:
    """Valid orders, one per id: readable amount and creation time, the latest image winning."""
    good = decoded(feed, shared).filter(F.col("total_amount").isNotNull() & F.col("create_time").isNotNull())
    return latest_by_id(good).withColumns(
        {"create_date": utc_date(F.col("create_time")), "create_hour": hour2(F.col("create_time"))}
    )


def valid_stream(feed: DataFrame) -> DataFrame:
    """Valid order images of a (watermarked) stream, before any per-id choice; the keyed sink makes that."""
    good = decoded(feed).filter(F.col("total_amount").isNotNull() & F.col("create_time").isNotNull())
    return good.withColumns({"create_date": utc_date(F.col("create_time")), "create_hour": hour2(F.col("create_time"))})


def facts(valid_orders: DataFrame, with_position: bool = False) -> DataFrame:
    """The order facts table: every order field, the day and hour, and the masked phone.

    ``with_position`` keeps ``entry_id, pos``, the change-log position that orders versions.
    """
    cols = [mask_phone(F.col("consignee_tel")).alias("consignee_tel") if f == "consignee_tel" else F.col(f) for f in ORDER_FIELDS]
    extra = ["entry_id", "pos"] if with_position else []
    return valid_orders.select(*cols, "create_date", "create_hour", *extra)


def clean(feed: DataFrame) -> DataFrame:
    """Every inserted order image with a readable creation time: day, hour and masked phone."""
    return (
        decoded(feed)
        .filter(F.col("create_time").isNotNull())
        .select(
            "entry_id",
            "pos",
            "id",
            utc_date(F.col("create_time")).alias("create_date"),
            hour2(F.col("create_time")).alias("create_hour"),
            mask_phone(F.col("consignee_tel")).alias("tel_masked"),
        )
    )


def rejects(feed: DataFrame) -> DataFrame:
    """Inserted order images with an empty id, an unreadable amount or an unreadable creation time."""
    rows = decode(order_elements(feed)).select(
        "entry_id",
        "pos",
        "id",
        F.col("id").isNull().alias("bad_id"),
        F.col("total_amount").isNull().alias("bad_amount"),
        F.col("create_time").isNull().alias("bad_time"),
        "record",
    )
    return rows.filter(F.col("bad_id") | F.col("bad_amount") | F.col("bad_time"))


def all_rejects(feed: DataFrame) -> DataFrame:
    """``rejects`` and the inserted order images that are not one JSON object, which ``bad_json`` tells apart."""
    broken = cdc.broken_records(feed, "order_info", ["INSERT"]).withColumn("bad_json", F.lit(True))
    return rejects(feed).withColumn("bad_json", F.lit(False)).unionByName(broken, allowMissingColumns=True)


def amount_on(valid_orders: DataFrame, day: dt.date) -> DataFrame:
    """One row: the day, its exact order amount as a double (0.0 when none) and its order count."""
    return valid_orders.filter(F.col("create_date") == F.lit(day)).agg(
        F.lit(day).alias("create_date"),
        money_sum(F.col("total_amount")).alias("order_amount"),
        F.count(F.lit(1)).alias("orders"),
    )


def amount_all_time(valid_orders: DataFrame) -> DataFrame:
    """One row: order amount and count over all days, with the first and last creation day."""
    return valid_orders.agg(
        money_sum(F.col("total_amount")).alias("order_amount"),
        F.count(F.lit(1)).alias("orders"),
        F.min("create_date").alias("first_day"),
        F.max("create_date").alias("last_day"),
    )


def amount_hourly(valid_orders: DataFrame, day: dt.date) -> DataFrame:
    """Order amount and count per creation hour of the day; hours without orders left out."""
    return (
        valid_orders.filter(F.col("create_date") == F.lit(day))
        .groupBy("create_hour")
        .agg(money_sum(F.col("total_amount")).alias("order_amount"), F.count(F.lit(1)).alias("orders"))
    )


def amount_vs_day_before(valid_orders: DataFrame, day: dt.date) -> DataFrame:
    """24 rows ``create_hour, today, yesterday`` of exact order amounts by creation hour."""
    before = day - dt.timedelta(days=1)
    by_hour = (
        valid_orders.filter(F.col("create_date").isin(F.lit(day), F.lit(before)))
        .groupBy(F.col("create_hour").alias("hour"))
        .agg(
            money_sum(F.when(F.col("create_date") == F.lit(day), F.col("total_amount"))).alias("today"),
            money_sum(F.when(F.col("create_date") == F.lit(before), F.col("total_amount"))).alias("yesterday"),
        )
    )
    return fill_hours(valid_orders.sparkSession, by_hour, ["today", "yesterday"], 0.0).withColumnRenamed(
        "hour", "create_hour"
    )


def province_bands(valid_orders: DataFrame, provinces: DataFrame, day: dt.date) -> DataFrame:
    """Orders and amount per province on the day, banded by hundreds of orders (bands 0 to 5).

    The province list is a fixed dimension of a few dozen rows; it is the
    preserved side of a join against orders already aggregated per province.
    """
    per_province = (
        valid_orders.filter(F.col("create_date") == F.lit(day))
        .groupBy(F.trim(F.col("province_id")).alias("pid"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("amount"))
    )
    joined = provinces.join(per_province, provinces.province_id.cast("string") == per_province.pid, "left")
    orders = F.coalesce(F.col("orders"), F.lit(0))
    return joined.select(
        "province_id",
        "province_name",
        orders.alias("orders"),
        F.coalesce(F.col("amount"), F.lit(0).cast(MONEY)).cast("double").alias("amount"),
        F.when(orders < 600, F.floor(orders / 100)).cast("int").alias("band"),
    )


def resolve_roots(order_rows: DataFrame) -> DataFrame:
    """Follow each order's parent links to its root order by pointer jumping.

    ``order_rows`` has ``id`` (unique) and ``parent`` (null for none). A link is
    followed only while the parent is a known order. Each round replaces every
    unfinished pointer by its target's pointer, doubling the distance covered,
    so a chain of length L finishes in about log2(L) rounds. Only orders on a
    chain (with a known parent, or the known parent of another order) take part,
    and only unfinished ones are joined again; every other order is its own root.
    Pointers that never reach an end after enough rounds lie on or lead into a
    cycle: their root and depth are null.
    Each round's state is checkpointed to cut the lineage.
    """
    from shoplens.session import ensure_checkpoint_dir

    spark = order_rows.sparkSession
    ensure_checkpoint_dir(spark)
    known = order_rows.select(F.col("id").alias("parent"))
    linked = order_rows.filter(F.col("parent").isNotNull()).select("id", "parent").join(known, "parent", "left_semi")
    roots = order_rows.join(linked.select("id"), "id", "left_anti").select("id", F.col("parent").isNotNull().alias("dangling"))
    ends = roots.join(linked.select(F.col("parent").alias("id")), "id", "left_semi")
    state = (
        linked.select("id", F.col("parent").alias("jump"), F.lit(1).cast("bigint").alias("depth"), F.lit(False).alias("done"), F.lit(False).alias("dangling"))
        .unionByName(ends.select("id", F.col("id").alias("jump"), F.lit(0).cast("bigint").alias("depth"), F.lit(True).alias("done"), "dangling"))
        .checkpoint()
    )
    open_links = state.filter(~F.col("done")).count()
    max_rounds = open_links.bit_length() + 1
    rounds = 0
    while open_links > 0 and rounds < max_rounds:
        target = state.select(*[F.col(c).alias(f"t_{c}") for c in state.columns])
        step = state.filter(~F.col("done")).join(target, F.col("jump") == F.col("t_id")).select(
            "id",
            F.col("t_jump").alias("jump"),
            (F.col("depth") + F.col("t_depth")).alias("depth"),
            F.col("t_done").alias("done"),
            F.col("t_dangling").alias("dangling"),
        )
        state = state.filter("done").unionByName(step).checkpoint()
        rounds += 1
        open_links = state.filter(~F.col("done")).count()
    resolved = state.filter(F.col("depth") > 0).select(
        "id",
        F.when(F.col("done"), F.col("jump")).alias("root_id"),
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
        "dangling",
    )
    return resolved.unionByName(roots.select("id", F.col("id").alias("root_id"), F.lit(0).alias("depth"), "dangling"))


def status_timeline(feed: DataFrame) -> DataFrame:
    """When each order was first set to paid and to shipped, and the seconds between.

    Taking the earliest time makes copies of an entry harmless, so the feed is not deduplicated.
    """
    images = cdc.elements(cdc.of_table(feed, "order_info", ["INSERT", "UPDATE"]).select("execute_ts", "op", "rows"))
    records = images.select(
        blank_to_null(field_text(F.col("obj"), "id")).alias("order_id"),
        F.when(F.col("op") == "UPDATE", field_text(F.col("obj"), "order_status")).alias("status"),
        "execute_ts",
    )
    first = lambda status: F.min(F.when(F.col("status") == status, F.col("execute_ts")))
    times = records.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        first(PAID).alias("paid_at"), first(SHIPPED).alias("shipped_at")
    )
    return times.withColumn("delay_s", (F.unix_micros("shipped_at") - F.unix_micros("paid_at")) / 1_000_000)
