"""The user dimension: the current version of each user from inserts and updates.

User images carry no version number, so the change log position
``(entry_id, pos)`` orders versions; deletes are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.json import blank_to_null, field_text
from shoplens.functions.time import parse_day
from shoplens.operators import cdc
from shoplens.operators.orders import latest_by_id

USER_COLUMNS = ["id", "login_name", "user_level", "gender", "birthday"]


def versions(feed: DataFrame, shared: DataFrame | None = None) -> DataFrame:
    """Every inserted or updated user image with a non-empty id, typed."""
    kept = cdc.table_entries(feed, "user_info", ["INSERT", "UPDATE"], shared)
    obj = F.col("obj")
    return (
        cdc.elements(kept)
        .filter(obj.isNotNull())
        .select(
            "entry_id",
            F.col("pos").cast("int").alias("pos"),
            "ingest_ts",
            "op",
            blank_to_null(field_text(obj, "id")).alias("id"),
            blank_to_null(field_text(obj, "login_name")).alias("login_name"),
            blank_to_null(field_text(obj, "user_level")).alias("user_level"),
            blank_to_null(field_text(obj, "gender")).alias("gender"),
            parse_day(field_text(obj, "birthday")).alias("birthday"),
        )
        .filter(F.col("id").isNotNull())
    )


def latest(user_versions: DataFrame) -> DataFrame:
    """One row per user id from its latest version, with the number of versions seen."""
    counted = user_versions.groupBy("id").agg(
        F.max_by(F.struct("login_name", "user_level", "gender", "birthday"), F.struct("entry_id", "pos")).alias("u"),
        F.count(F.lit(1)).alias("versions"),
        F.min("ingest_ts").alias("first_seen"),
    )
    return counted.select("id", "u.*", "versions", "first_seen")


__all__ = ["versions", "latest", "latest_by_id", "USER_COLUMNS"]
