"""Change-feed routing: keep the shop database's row changes and fan them out per table.

Input rows are ``change_feed`` entries. An entry carries the after-image of each
changed row in ``rows``, one JSON object of column name to string value. The
feed may deliver an entry twice under the same ``entry_id``; copies count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.json import field_text, with_object

SHOP_DB = "shop_db"
ROW_DATA = "ROWDATA"

#: Routing rules (table, operation) -> topic. Every other pair is dropped: order and
#: line updates and all deletes never reach a topic.
ROUTES = [
    ("order_info", "INSERT", "order"),
    ("order_detail", "INSERT", "order_detail"),
    ("user_info", "INSERT", "user"),
    ("user_info", "UPDATE", "user"),
]


def row_changes(feed: DataFrame) -> DataFrame:
    """Entries of the subscribed shop database that carry row data (no transaction markers)."""
    return feed.filter((F.col("database") == F.lit(SHOP_DB)) & (F.col("entry_type") == F.lit(ROW_DATA)))


def of_table(feed: DataFrame, table: str, ops: list[str]) -> DataFrame:
    """Row changes of one table and some operations; a plain filter the Parquet reader applies."""
    return row_changes(feed).filter((F.col("table_name") == F.lit(table)) & F.col("op").isin(*ops))


def distinct_entries(feed: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``entry_id`` with the given columns, from its earliest-arriving copy.

    Filter before calling: copies of an entry are equal, so filtering first is
    the same and shuffles less. The aggregate combines copies map-side.
    """
    others = [c for c in columns if c != "entry_id"]
    pick = F.min_by(F.struct(*others), F.struct("ingest_ts", "log_file", "log_pos")).alias("e")
    return feed.groupBy("entry_id").agg(pick).select("entry_id", "e.*")


def entries_once(feed: DataFrame, columns: list[str]) -> DataFrame:
    """``distinct_entries`` for batches, ``dropDuplicates`` within the watermark for streams."""
    if feed.isStreaming:
        return feed.dropDuplicatesWithinWatermark(["entry_id"]).select(*columns)
    return distinct_entries(feed, columns)


def routed_entries(feed: DataFrame) -> DataFrame:
    """Distinct entries of every routed (table, operation) pair, deduplicated in one shuffle.

    Jobs that need orders, lines and users together take their tables from
    this one frame: the deduplication exchange below it is identical in every
    branch, so Spark computes it once and reuses it.
    """
    routed = row_changes(feed).filter(topic_of(F.col("table_name"), F.col("op")).isNotNull())
    return entries_once(routed, ["entry_id", "ingest_ts", "table_name", "op", "rows"])


def table_entries(feed: DataFrame, table: str, ops: list[str], shared: DataFrame | None = None) -> DataFrame:
    """Distinct entries of one table and some operations: ``entry_id, ingest_ts, op, rows``.

    With ``shared`` (from ``routed_entries``) the entries are taken from it;
    otherwise only this table's entries are read and deduplicated.
    """
    if shared is not None:
        picked = shared.filter((F.col("table_name") == F.lit(table)) & F.col("op").isin(*ops))
        return picked.select("entry_id", "ingest_ts", "op", "rows")
    return entries_once(of_table(feed, table, ops), ["entry_id", "ingest_ts", "op", "rows"])


def elements(entries: DataFrame) -> DataFrame:
    """One row per element of ``rows``: ``pos`` (zero-based), ``record`` (the text) and ``obj``
    (the parsed object, null when the text is not one JSON object)."""
    others = [c for c in entries.columns if c != "rows"]
    return with_object(entries.select(*others, F.posexplode("rows").alias("pos", "record")), "record")


def broken_records(feed: DataFrame, table: str, ops: list[str]) -> DataFrame:
    """After-images of one table that are not one JSON object: ``entry_id, pos, record``."""
    rows = elements(table_entries(feed, table, ops)).filter(F.col("obj").isNull())
    return rows.select("entry_id", F.col("pos").cast("int").alias("pos"), "record")


def topic_of(table, op) -> F.Column:
    """Topic of a (table, operation) pair by ``ROUTES``; null for pairs that are dropped."""
    rule = None
    for t, o, topic in ROUTES:
        cond = (table == F.lit(t)) & (op == F.lit(o))
        rule = F.when(cond, F.lit(topic)) if rule is None else rule.when(cond, F.lit(topic))
    return rule


def row_filter(feed: DataFrame) -> DataFrame:
    """Distinct shop row-data entries with their number of changed rows."""
    kept = entries_once(row_changes(feed), ["entry_id", "ingest_ts", "table_name", "op", "rows"])
    return kept.select("entry_id", "ingest_ts", "table_name", "op", F.size("rows").alias("row_count"))


def flatten(feed: DataFrame) -> DataFrame:
    """One row per parsed after-image: its position, row id and number of columns."""
    kept = entries_once(row_changes(feed), ["entry_id", "ingest_ts", "table_name", "op", "rows"])
    return (
        elements(kept)
        .filter(F.col("obj").isNotNull())
        .select(
            "entry_id",
            F.col("pos").cast("int").alias("pos"),
            "table_name",
            "op",
            "ingest_ts",
            field_text(F.col("obj"), "id").alias("row_id"),
            F.size(F.map_keys(F.try_variant_get("obj", "$", "map<string,variant>"))).cast("int").alias("n_columns"),
        )
    )


def rejects(feed: DataFrame) -> DataFrame:
    """After-images of shop row changes that are not one JSON object, kept as text."""
    kept = entries_once(row_changes(feed), ["entry_id", "ingest_ts", "table_name", "op", "rows"])
    return (
        elements(kept)
        .filter(F.col("obj").isNull())
        .select("entry_id", F.col("pos").cast("int").alias("pos"), "table_name", "op", "record")
    )


def route(feed: DataFrame) -> DataFrame:
    """Routed records: ``entry_id, pos, topic, ingest_ts, record``, one per element of a routed entry.

    The routing filter runs before deduplication, so entries of unrouted tables
    and operations are never shuffled. Elements are passed on as text, valid or
    not; decoders reject bad ones.
    """
    routed = row_changes(feed).withColumn("topic", topic_of(F.col("table_name"), F.col("op"))).filter(
        F.col("topic").isNotNull()
    )
    kept = entries_once(routed, ["entry_id", "ingest_ts", "topic", "rows"])
    return kept.select("entry_id", "topic", "ingest_ts", F.posexplode("rows").alias("pos", "record")).select(
        "entry_id", F.col("pos").cast("int").alias("pos"), "topic", "ingest_ts", "record"
    )


def duplicate_entries(feed: DataFrame) -> DataFrame:
    """Entries delivered more than once, whether the copies are identical, and the first copy's table and op.

    Counting ``entry_id`` alone finds the repeated ids with a shuffle of one
    long per row; only those entries are then compared column by column.
    """
    repeated = feed.groupBy("entry_id").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)
    copies = feed.join(repeated, "entry_id", "left_semi")
    whole = F.struct(*feed.columns)
    return copies.groupBy("entry_id").agg(
        F.count(F.lit(1)).alias("copies"),
        (F.size(F.collect_set(whole)) == 1).alias("identical"),
        F.min_by(F.struct("table_name", "op"), F.struct("ingest_ts", "log_file", "log_pos")).alias("first"),
    ).select("entry_id", "copies", "identical", "first.table_name", "first.op")
