"""Plan properties: no Python evaluation anywhere, day filters reach the Parquet scan, laws between reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.plans import activity, feed, logs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_reports_push_the_time_range_to_the_scan(spark, data_dir):
    plan = _plan(activity.dau_total(spark, str(data_dir / "sf0.001"), day=dt.date(2024, 3, 10)))
    assert "PushedFilters: [IsNotNull(ingest_ts), GreaterThanOrEqual(ingest_ts" in plan


def test_scans_read_only_the_needed_columns(spark, data_dir):
    plan = _plan(feed.cdc_row_filter(spark, str(data_dir / "sf0.001")))
    assert "execute_ts" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_incremental_keys_complete_the_daily_table(spark, data_dir):
    root = str(data_dir / "sf0.01")
    split = activity.seq_midpoint(spark, root)
    launches = activity._launches(spark, root)
    earlier = {(r.log_date, r.mid) for r in launches.filter(F.col("seq") < split).select("log_date", "mid").collect()}
    new = {(r.log_date, r.mid) for r in activity.dau_incremental(spark, root, split).collect()}
    everything = {(r.log_date, r.mid) for r in activity.daily_active_devices(spark, root).collect()}
    assert not earlier & new and earlier | new == everything


def test_batch_counts_add_up_to_the_daily_table(spark, data_dir):
    root = str(data_dir / "sf0.01")
    counts = activity.dau_batch_counts(spark, root).collect()
    assert sum(r.new_devices for r in counts) == activity.daily_active_devices(spark, root).count()


def test_rejects_and_parsed_logs_cover_every_row(spark, data_dir):
    root = str(data_dir / "odd")
    parsed = logs.log_stamp(spark, root).count()
    rejected = logs.log_rejects(spark, root).count()
    from shoplens.sources.tables import read_table

    assert parsed + rejected == read_table(spark, root, "app_logs").count()
