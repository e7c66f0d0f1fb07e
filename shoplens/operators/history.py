"""Every version of every shop table row: when it held, and what changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.json import field_text
from shoplens.operators import cdc

OPS = ["INSERT", "UPDATE", "DELETE"]


def _fields(obj: Column) -> Column:
    """Field name to JSON text of an object; a JSON null is a null value."""
    fields = F.try_variant_get(obj, "$", "map<string,variant>")
    return F.transform_values(fields, lambda _, value: F.nullif(F.to_json(value), F.lit("null")))


def _changed(new: Column, old: Column) -> Column:
    """Names of the fields whose value differs, sorted; an absent field equals null."""
    old = F.coalesce(old, F.create_map().cast("map<string,string>"))
    names = F.array_union(F.map_keys(new), F.map_keys(old))
    return F.array_sort(F.filter(names, lambda k: ~F.try_element_at(new, k).eqNullSafe(F.try_element_at(old, k))))


def row_history(feed: DataFrame) -> DataFrame:
    """One row per version of a shop table row, numbered from 1 in order of commit time and change-log position.

    ``valid_to`` is the next version's commit time, null for the last;
    ``is_current`` marks the last version of a row that is not deleted;
    ``changed`` lists the fields that differ from the version before. Copies and
    late deliveries of an entry change nothing.

    Versions are first numbered within each day, then days are put together, so
    a row that changes all the time is not sorted in one task. There is about one
    such day per version, so the days are never broadcast.
    """
    kept = cdc.row_changes(feed).filter(F.col("op").isin(OPS))
    parsed = cdc.elements(cdc.entries_once(kept, ["entry_id", "ingest_ts", "execute_ts", "table_name", "op", "rows"]))
    rows = parsed.filter(F.length(field_text(F.col("obj"), "id")) > 0).select(
        "table_name", field_text(F.col("obj"), "id").alias("id"), F.to_date("execute_ts").alias("day"),
        "execute_ts", "entry_id", "pos", "op", "record", _fields(F.col("obj")).alias("fields"),
    )
    row, position = ["table_name", "id"], F.struct("execute_ts", "entry_id", "pos")
    in_day = Window.partitionBy(*row, "day").orderBy("execute_ts", "entry_id", "pos")
    numbered = rows.select(
        "*",
        F.row_number().over(in_day).alias("nth"),
        F.lag("fields").over(in_day).alias("fields_before"),
        F.lead("execute_ts").over(in_day).alias("next"),
    )
    days = rows.groupBy(*row, "day").agg(
        F.count("*").alias("n"), F.min("execute_ts").alias("first"), F.max_by("fields", position).alias("last_fields")
    )
    by_day = Window.partitionBy(*row).orderBy("day")
    around = days.select(
        *row,
        "day",
        F.coalesce(F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.lag("last_fields").over(by_day).alias("day_before"),
        F.lead("first").over(by_day).alias("day_after"),
    )
    valid_to = F.coalesce("next", "day_after")
    before = F.when(F.col("nth") == 1, F.col("day_before")).otherwise(F.col("fields_before"))
    return numbered.join(around.hint("merge"), [*row, "day"]).select(
        *row,
        (F.col("earlier") + F.col("nth")).alias("version"),
        "op",
        F.col("execute_ts").alias("valid_from"),
        valid_to.alias("valid_to"),
        (valid_to.isNull() & (F.col("op") != "DELETE")).alias("is_current"),
        _changed(F.col("fields"), before).alias("changed"),
        "record",
    )


def as_of(history: DataFrame, table: str, when: dt.datetime | str) -> DataFrame:
    """The rows of one table as they stood at a time: ``id, version, valid_from, record``; deleted rows are left out."""
    when = F.lit(when).cast("timestamp")
    held = (F.col("valid_from") <= when) & F.coalesce(F.col("valid_to") > when, F.lit(True))
    return history.filter((F.col("table_name") == table) & held & (F.col("op") != "DELETE")).select("id", "version", "valid_from", "record")
