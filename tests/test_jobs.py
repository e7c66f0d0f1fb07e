"""Whole jobs on empty tables, on reruns with changed input, and their rejects. The log and feed rows are made up for these tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shoplens.operators import intake
from shoplens.plans import jobs
from shoplens.sources.sinks import PartTable
from shoplens.sources.tables import no_rows, read_table, table_path

NOON = dt.datetime(2024, 3, 5, 12, 0, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("job", ["order_facts_job", "user_dimension_job", "sale_detail_job", "coupon_alerts_job", "keyed_upsert_job"])
def test_jobs_take_empty_tables(spark, scratch, job):
    for name in ("app_logs", "change_feed"):
        no_rows(spark, name).write.parquet(table_path(scratch, name))
    assert getattr(jobs, job)(spark, scratch, f"{scratch}/out").collect() == []


def _write_logs(spark, root, events):
    body = lambda uid, evid: json.dumps({"type": "event", "mid": "m", "uid": uid, "evid": evid, "itemid": 1})
    rows = [(i, NOON + dt.timedelta(seconds=at), "c", body(uid, evid)) for i, (at, uid, evid) in enumerate(events)]
    spark.createDataFrame(rows, no_rows(spark, "app_logs").schema).write.mode("overwrite").parquet(table_path(root, "app_logs"))


def test_a_late_click_withdraws_stored_alerts(spark, scratch):
    claims = [(0, "a", "coupon"), (5, "b", "coupon"), (9, "c", "coupon")]
    _write_logs(spark, scratch, claims)
    first = jobs.coupon_alerts_job(spark, scratch, f"{scratch}/out").collect()
    assert first and sorted(first) == sorted(jobs.coupon_alerts_job(spark, scratch, f"{scratch}/out").collect())
    _write_logs(spark, scratch, [*claims, (4, "a", "clickItem")])
    assert jobs.coupon_alerts_job(spark, scratch, f"{scratch}/out").collect() == []


def test_slices_of_logs_give_the_alerts_of_one_run_over_all(spark, data_dir, scratch):
    """Also with a run that stored its events but ended before it wrote alerts."""
    logs = read_table(spark, str(data_dir / "sf0.01"), "app_logs").filter(F.to_date("ingest_ts") <= "2024-03-06")
    bounds = [0, *logs.approxQuantile("seq", [0.3, 0.31, 0.7], 0), 1 << 40]
    for part, (low, high) in enumerate(zip(bounds, bounds[1:])):
        logs.filter((F.col("seq") >= low) & (F.col("seq") < high)).write.parquet(table_path(f"{scratch}/{part}", "app_logs"))
    logs.write.parquet(table_path(f"{scratch}/all", "app_logs"))
    want = sorted(jobs.coupon_alerts_job(spark, f"{scratch}/all", f"{scratch}/whole").collect())
    for part in range(4):
        if part == 2:
            rows = intake.behaviour(read_table(spark, f"{scratch}/{part}", "app_logs")).withColumn("dt", F.to_date("ingest_ts"))
            PartTable(f"{scratch}/out/events").write(rows, 2)
        got = jobs.coupon_alerts_job(spark, f"{scratch}/{part}", f"{scratch}/out")
    assert len(want) > 50 and sorted(got.collect()) == want


def test_broken_orders_and_lines_reach_the_rejects(spark, scratch):
    good = '{"id": "1", "order_id": "1", "total_amount": "1.5", "order_price": "1.5", "create_time": "2024-03-05 12:00:00"}'
    images = [good, good[:20], good.replace("1.5", "n/a")]
    rows = [
        (i, "f", i, NOON, NOON, "shop_db", table, "ROWDATA", "INSERT", images)
        for i, table in enumerate(["order_info", "order_detail"])
    ]
    spark.createDataFrame(rows, no_rows(spark, "change_feed").schema).write.parquet(table_path(scratch, "change_feed"))
    for job in (jobs.order_facts_job, jobs.sale_detail_job):
        out = f"{scratch}/{job.__name__}"
        job(spark, scratch, out)
        assert sorted(r.record for r in spark.read.parquet(f"{out}/rejects").collect()) == sorted(images[1:])
