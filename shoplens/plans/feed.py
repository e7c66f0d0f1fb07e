"""Change-feed reports and the user dimension over ``change_feed``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import cdc, users
from shoplens.sources.tables import read_table


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "change_feed")


def cdc_routing(spark: SparkSession, root: str) -> DataFrame:
    """Routed after-images: order inserts, line inserts, user inserts and updates."""
    return cdc.route(_feed(spark, root))


def cdc_row_filter(spark: SparkSession, root: str) -> DataFrame:
    """Distinct row-data entries of the shop database with their number of changed rows."""
    return cdc.row_filter(_feed(spark, root))


def cdc_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per parsed after-image of a shop row change: position, row id, column count."""
    return cdc.flatten(_feed(spark, root))


def cdc_rejects(spark: SparkSession, root: str) -> DataFrame:
    """After-images of shop row changes that are not one JSON object."""
    return cdc.rejects(_feed(spark, root))


def cdc_duplicate_entries(spark: SparkSession, root: str) -> DataFrame:
    """Entries delivered more than once, and whether the copies are identical."""
    return cdc.duplicate_entries(_feed(spark, root))


def user_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every inserted or updated user image, typed."""
    return users.versions(_feed(spark, root)).select(
        "entry_id", "pos", "ingest_ts", "op", "id", "login_name", "user_level", "gender", "birthday"
    )


def users_latest(spark: SparkSession, root: str) -> DataFrame:
    """The current version of each user and its number of versions."""
    return users.latest(users.versions(_feed(spark, root))).select(
        "id", "login_name", "user_level", "gender", "birthday", "versions"
    )
