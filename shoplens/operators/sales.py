"""The sale-detail wide table: order lines joined to their orders and enriched with the buyer.

Lines carry no timestamp of their own, so arrival time (``ingest_ts`` of the
change entry) orders them against their order: a line joins its order when the
two arrive at most one hour apart, either first. That is the bound a live run
can keep in join state; lines outside it are reported, not joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.json import blank_to_null, field_text
from shoplens.functions.numbers import money
from shoplens.functions.time import ms_between
from shoplens.operators import cdc
from shoplens.operators.orders import latest_by_id

#: Largest arrival gap, in seconds, between a line and its order; bounds inclusive.
JOIN_BOUND_SECONDS = 3600
_INT = r"^\s*[+-]?\d+\s*$"
_DIGITS = r"^[0-9]+\z"


def line_images(feed: DataFrame, shared: DataFrame | None = None) -> DataFrame:
    """Every parsed inserted order-line image, typed; id, price and the rest may be null."""
    kept = cdc.table_entries(feed, "order_detail", ["INSERT"], shared).drop("op")
    obj = F.col("obj")
    text = {f: blank_to_null(field_text(obj, f)) for f in ("id", "order_id", "sku_id", "sku_name", "img_url")}
    num = field_text(obj, "sku_num")
    return (
        cdc.elements(kept)
        .filter(obj.isNotNull())
        .select(
            "entry_id",
            F.col("pos").cast("int").alias("pos"),
            "ingest_ts",
            *[c.alias(n) for n, c in text.items()],
            money(field_text(obj, "order_price")).alias("order_price"),
            F.when(num.rlike(_INT), num.try_cast("int")).alias("sku_num"),
            F.when(num.rlike(_DIGITS), num.try_cast("bigint")).alias("quantity"),
            "record",
        )
    )


def line_versions(feed: DataFrame, shared: DataFrame | None = None) -> DataFrame:
    """Every inserted order-line image with a non-empty id, typed; price may be null."""
    return line_images(feed, shared).filter(F.col("id").isNotNull())


def line_rejects(feed: DataFrame) -> DataFrame:
    """Inserted order-line images that are not one JSON object or lack an id or a readable price."""
    bad = line_images(feed).filter(F.col("id").isNull() | F.col("order_price").isNull())
    broken = cdc.broken_records(feed, "order_detail", ["INSERT"])
    return bad.select("entry_id", "pos", "id", "record").unionByName(broken, allowMissingColumns=True)


def lines(feed: DataFrame, shared: DataFrame | None = None) -> DataFrame:
    """One row per line id, the latest image winning."""
    return latest_by_id(line_versions(feed, shared))


def within_bound(line_ts, order_ts) -> F.Column:
    """The line arrived at most ``JOIN_BOUND_SECONDS`` before or after its order, bounds included."""
    bound = F.expr(f"INTERVAL {JOIN_BOUND_SECONDS} SECONDS")
    return (line_ts >= order_ts - bound) & (line_ts <= order_ts + bound)


def gap_ms(line_ts, order_ts) -> F.Column:
    """Line arrival minus order arrival in whole milliseconds."""
    return ms_between(line_ts, order_ts)


def interval_join(line_rows: DataFrame, order_rows: DataFrame) -> DataFrame:
    """Lines matched to their order within the arrival bound.

    Output keeps the line's columns prefixed ``l_`` and the order's ``o_``.
    An equi-join on the order id (one order per id, so no key explodes)
    followed by the time bound.
    """
    lhs = line_rows.select([F.col(c).alias(f"l_{c}") for c in line_rows.columns])
    rhs = order_rows.select([F.col(c).alias(f"o_{c}") for c in order_rows.columns])
    return lhs.join(
        rhs, (F.col("l_order_id") == F.col("o_id")) & within_bound(F.col("l_ingest_ts"), F.col("o_ingest_ts")), "inner"
    )


def age_on(birthday, day) -> F.Column:
    """Whole 365-day years from birthday to the day (leap days ignored, as the dashboard defines age)."""
    return F.floor(F.datediff(day, birthday) / 365).cast("int")


def wide(matched: DataFrame, users: DataFrame, how: str = "inner") -> DataFrame:
    """Sale rows from matched lines and orders, enriched with the buyer's current version.

    ``how="inner"`` drops sales whose buyer is unknown; ``how="left"`` keeps
    them with empty user fields.
    """
    u = users.select(
        F.col("id").alias("u_id"),
        F.col("gender").alias("user_gender"),
        F.col("user_level"),
        F.col("birthday").alias("u_birthday"),
        F.col("first_seen").alias("u_first_seen"),
    )
    joined = matched.join(u, F.col("o_user_id") == F.col("u_id"), how)
    dt = F.col("o_create_date")
    return joined.select(
        F.col("l_id").alias("order_detail_id"),
        F.col("o_id").alias("order_id"),
        F.col("o_order_status").alias("order_status"),
        F.col("o_create_time").alias("create_time"),
        F.col("o_user_id").alias("user_id"),
        F.col("l_sku_id").alias("sku_id"),
        "user_gender",
        age_on(F.col("u_birthday"), dt).alias("user_age"),
        "user_level",
        F.col("l_order_price").cast("double").alias("sku_price"),
        F.col("l_sku_name").alias("sku_name"),
        dt.alias("dt"),
        F.greatest(F.col("l_ingest_ts"), F.col("o_ingest_ts")).alias("sale_ts"),
        F.col("u_first_seen").alias("user_first_seen"),
        F.col("l_quantity").alias("quantity"),
    )


SALE_COLUMNS = [
    "order_detail_id",
    "order_id",
    "order_status",
    "create_time",
    "user_id",
    "sku_id",
    "user_gender",
    "user_age",
    "user_level",
    "sku_price",
    "sku_name",
    "dt",
]


def reconcile(order_rows: DataFrame, line_rows: DataFrame) -> DataFrame:
    """Full outer match of order ids with line order ids, with no time bound."""
    o = order_rows.select(F.col("id").alias("order_id")).distinct().withColumn("has_order", F.lit(True))
    d = line_rows.groupBy("order_id").agg(F.count_distinct("id").alias("n_lines"))
    both = o.join(d, "order_id", "full_outer")
    has_order = F.coalesce(F.col("has_order"), F.lit(False))
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0))
    return both.select(
        "order_id",
        has_order.alias("has_order"),
        n_lines.alias("n_lines"),
        F.when(has_order & (n_lines > 0), F.lit("matched"))
        .when(has_order, F.lit("order_only"))
        .otherwise(F.lit("line_only"))
        .alias("state"),
    )


def unmatched(line_rows: DataFrame, order_rows: DataFrame) -> DataFrame:
    """Lines that never join their order, with the reason: no order, too early or too late."""
    o = order_rows.select(F.col("id").alias("o_id"), F.col("ingest_ts").alias("o_ts"))
    joined = line_rows.join(o, F.col("order_id") == F.col("o_id"), "left")
    gap = gap_ms(F.col("ingest_ts"), F.col("o_ts"))
    reason = (
        F.when(F.col("o_id").isNull(), F.lit("no_order"))
        .when(F.col("ingest_ts") < F.col("o_ts") - F.expr(f"INTERVAL {JOIN_BOUND_SECONDS} SECONDS"), F.lit("too_early"))
        .when(F.col("ingest_ts") > F.col("o_ts") + F.expr(f"INTERVAL {JOIN_BOUND_SECONDS} SECONDS"), F.lit("too_late"))
    )
    return joined.select(
        F.col("id").alias("order_detail_id"),
        "order_id",
        reason.alias("reason"),
        F.when(F.col("o_id").isNotNull(), gap).alias("gap_ms"),
    ).filter(F.col("reason").isNotNull())


def wide_as_of(matched: DataFrame, user_versions: DataFrame) -> DataFrame:
    """Sale rows whose buyer has a version that arrived by the sale time, from the latest such version.

    Used by the live job: a micro-batch of matched lines and orders meets every
    stored user version of its buyers, keeps versions that arrived no later
    than the sale (the later of order and line arrival), and takes the latest
    of those by change-log position.
    """
    sale_ts = F.greatest(F.col("l_ingest_ts"), F.col("o_ingest_ts"))
    v = user_versions.select(
        F.col("id").alias("u_id"),
        F.col("ingest_ts").alias("u_ts"),
        F.struct(F.col("entry_id"), F.col("pos")).alias("u_pos"),
        F.col("gender").alias("u_gender"),
        F.col("user_level").alias("u_level"),
        F.col("birthday").alias("u_birthday"),
    )
    joined = matched.withColumn("sale_ts", sale_ts).join(
        v, (F.col("o_user_id") == F.col("u_id")) & (F.col("u_ts") <= F.col("sale_ts"))
    )
    best = joined.groupBy("l_id").agg(
        F.max_by(F.struct(*[c for c in joined.columns if c != "l_id"]), F.col("u_pos")).alias("r")
    ).select("l_id", "r.*")
    return _as_of_rows(best)


def _as_of_rows(best: DataFrame) -> DataFrame:
    """Sale columns from a matched row carrying its chosen user version (``u_`` columns)."""
    dt = F.col("o_create_date")
    return best.select(
        F.col("l_id").alias("order_detail_id"),
        F.col("o_id").alias("order_id"),
        F.col("o_order_status").alias("order_status"),
        F.col("o_create_time").alias("create_time"),
        F.col("o_user_id").alias("user_id"),
        F.col("l_sku_id").alias("sku_id"),
        F.col("u_gender").alias("user_gender"),
        age_on(F.col("u_birthday"), dt).alias("user_age"),
        F.col("u_level").alias("user_level"),
        F.col("l_order_price").cast("double").alias("sku_price"),
        F.col("l_sku_name").alias("sku_name"),
        dt.alias("dt"),
        F.col("sale_ts"),
    )
