"""Log intake reports and jobs over ``app_logs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import intake
from shoplens.sources.tables import read_table


def _logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "app_logs")


def log_routing(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed log stamped with its receive time and routed to the 'start' or 'event' topic."""
    return intake.route(_logs(spark, root))


def log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Received logs whose body is not a single JSON object."""
    return intake.rejects(_logs(spark, root))


def log_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Receive time against the client's own ``ts`` for every parsed log."""
    return intake.stamp(_logs(spark, root))


def log_route_counts(spark: SparkSession, root: str) -> DataFrame:
    """Parsed logs per UTC day and topic."""
    return intake.route_counts(_logs(spark, root))


def startup_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed launch records with UTC day and hour."""
    return intake.decode_launches(_logs(spark, root))


def event_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed behaviour records with UTC day and hour."""
    return intake.decode_events(_logs(spark, root))


def resend_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Log bodies received more than once (client resends)."""
    return intake.resend_duplicates(_logs(spark, root))


def arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Lateness of log arrival per collector and UTC day, for sizing stream watermarks."""
    return intake.arrival_lag(_logs(spark, root))


def log_archive_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw bodies with their UTC receive day, as the daily archive stores them."""
    return _logs(spark, root).select("seq", "ingest_ts", F.to_date("ingest_ts").alias("dt"), F.col("body").alias("line"))
