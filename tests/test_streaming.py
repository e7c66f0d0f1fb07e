"""Streaming jobs over a landing folder fed file by file, stopped and restarted, against the batch jobs."""

from pathlib import Path
import pyarrow.parquet as pq
import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from shoplens import streaming
from shoplens.operators import intake
from shoplens.plans import activity, feed, jobs, logs
from shoplens.plans import sales as sale_plans
from shoplens.sources.sinks import KeyedTable
from shoplens.sources.tables import read_table


def _split(spark, data_dir, name, order, parts, staging):
    """Write the table as ``parts`` files in ``order`` (one file per range), first range first."""
    df = read_table(spark, str(data_dir / "sf0.001"), name)
    bounds = df.agg(F.min(order), F.max(order)).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo + parts - 1) // parts
    files = []
    for i in range(parts):
        out = f"{staging}/{name}-{i}"
        df.filter((F.col(order) >= lo + i * step) & (F.col(order) < lo + (i + 1) * step)).coalesce(1).write.parquet(out)
        part = next(p for p in sorted(os.listdir(out)) if p.endswith(".parquet"))
        files.append(f"{out}/{part}")
    return files


def _land(files, landing, start):
    for i, f in enumerate(files):
        target = f"{landing}/part-{i:03d}.parquet"
        shutil.copy(f, target)
        os.utime(target, (start + i, start + i))


@pytest.fixture()
def landing(spark, data_dir, scratch):
    def make(name, order):
        files = _split(spark, data_dir, name, order, 4, f"{scratch}/staging")
        folder = f"{scratch}/landing-{name}"
        os.makedirs(folder)
        return files, folder

    return make


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_log_intake_stream_survives_a_restart(spark, data_dir, scratch, landing):
    files, folder = landing("app_logs", "seq")
    _land(files[:2], folder, 1_000_000)
    out = f"{scratch}/out"
    streaming.stream_log_intake(spark, folder, out, glob="*.parquet", files_per_batch=1)
    _land(files, folder, 1_000_000)
    got = streaming.stream_log_intake(spark, folder, out, glob="*.parquet", files_per_batch=1)
    want = logs.log_routing(spark, str(data_dir / "sf0.001"))
    assert _rows(got) == _rows(want)


def test_dau_stream_keys_equal_the_batch_table(spark, data_dir, scratch, landing):
    files, folder = landing("app_logs", "seq")
    _land(files, folder, 1_000_000)
    got = streaming.stream_daily_active_devices(spark, folder, f"{scratch}/out", glob="*.parquet", files_per_batch=1)
    want = activity.daily_active_devices(spark, str(data_dir / "sf0.001"))
    got_keys = _rows(got.select("log_date", "mid"))
    assert len(got_keys) == len(set(got_keys))
    # Only a key whose launches all arrive after one of two days later may be absent.
    newest, in_time = dt.date.min, set()
    launches = intake.launches(read_table(spark, str(data_dir / "sf0.001"), "app_logs")).select("seq", "log_date", "mid")
    for r in sorted(launches.collect()):
        if newest == dt.date.min or newest - r.log_date < dt.timedelta(days=2):
            in_time.add((r.log_date, r.mid))
        newest = max(newest, r.log_date)
    assert in_time <= set(got_keys) <= set(_rows(want.select("log_date", "mid"))) and in_time


def test_change_feed_streams_equal_the_batch_jobs(spark, data_dir, scratch, landing):
    files, folder = landing("change_feed", "entry_id")
    _land(files[:3], folder, 2_000_000)
    root = str(data_dir / "sf0.001")
    out = f"{scratch}/out"
    streaming.stream_cdc_routing(spark, folder, f"{out}/r", glob="*.parquet", files_per_batch=1)
    _land(files, folder, 2_000_000)
    routed = streaming.stream_cdc_routing(spark, folder, f"{out}/r", glob="*.parquet", files_per_batch=1)
    assert _rows(routed) == _rows(jobs.cdc_routing_job(spark, root, f"{out}/batch-r"))
    users = streaming.stream_user_dimension(spark, folder, f"{out}/u", glob="*.parquet", files_per_batch=2)
    assert _rows(users) == _rows(feed.users_latest(spark, root).drop("versions"))
    facts = streaming.stream_order_facts(spark, folder, f"{out}/o", glob="*.parquet", files_per_batch=2)
    want = jobs.order_facts_job(spark, root, f"{out}/batch-o").select(*facts.columns)
    assert _rows(facts) == _rows(want)


def test_sale_stream_rows_are_batch_rows(spark, data_dir, scratch, landing):
    files, folder = landing("change_feed", "entry_id")
    _land(files, folder, 3_000_000)
    root = str(data_dir / "sf0.001")
    got = streaming.stream_sale_detail(spark, folder, f"{scratch}/out", glob="*.parquet", files_per_batch=1)
    keys = [r.order_detail_id for r in got.collect()]
    assert len(keys) == len(set(keys))
    batch = sale_plans.sale_rows(spark, root)
    assert set(keys) <= {r.order_detail_id for r in batch.collect()}
    must = batch.filter(F.col("user_first_seen") <= F.col("sale_ts"))
    early = {r.order_detail_id for r in must.collect()}
    assert early <= set(keys)
    sale_cols = ["order_detail_id", "order_id", "user_id", "sku_price", "sku_name", "dt"]
    assert set(_rows(got.select(*sale_cols))) <= set(_rows(batch.select(*sale_cols)))


def test_alert_stream_agrees_where_no_event_is_late(spark, data_dir, scratch, landing):
    """The stream stops and starts again; no alert is missing, and each is written once."""
    files, folder = landing("app_logs", "seq")
    root, out = str(data_dir / "sf0.001"), f"{scratch}/out"
    for part in range(1, 5):
        _land(files[:part], folder, 4_000_000)
        rows = streaming.stream_coupon_alerts(spark, folder, out, glob="*.parquet", files_per_batch=1).collect()
    got = {r.alert_id: tuple(r) for r in rows}
    written = [r.alert_id for r in KeyedTable(f"{out}/data/alerts", ["alert_id"], ["ts"]).versions(spark).collect()]
    assert len(got) == len(rows) and len(written) == len(set(written)) and 0 < len(written) < len(got) + 1
    want = {r.alert_id: tuple(r) for r in jobs.coupon_alerts_job(spark, root, f"{scratch}/batch").collect()}
    logs_df = read_table(spark, root, "app_logs").select("seq", "ingest_ts").collect()
    newest, late_times = dt.datetime.min, []
    for r in sorted(logs_df):
        if newest > dt.datetime.min and newest - r.ingest_ts > dt.timedelta(minutes=10):
            late_times.append(r.ingest_ts)
        newest = max(newest, r.ingest_ts)

    def touched(alert_id):
        minute = dt.datetime(1970, 1, 1) + dt.timedelta(minutes=int(alert_id.rsplit("_", 1)[1]))
        return any(minute - dt.timedelta(seconds=300) <= t < minute + dt.timedelta(minutes=1) for t in late_times)

    certain = {i for i in set(got) | set(want) if not touched(i)}
    assert len(certain) > 0.5 * len(want)
    assert {i: got.get(i) for i in certain} == {i: want.get(i) for i in certain}


def test_change_feed_streams_lose_no_late_entry(spark, data_dir, scratch):
    """The feed is cut in file order, so its late entries and copies arrive batches later; each stream restarts midway."""
    root = str(data_dir / "odd")
    table = pq.read_table(f"{root}/change_feed.parquet")
    folder = Path(scratch) / "landing"
    folder.mkdir()
    size = -(-table.num_rows // 4)
    names = ["stream_cdc_routing", "stream_user_dimension", "stream_order_facts", "stream_sale_detail"]
    for part in range(4):
        path = folder / f"part-{part}.parquet"
        pq.write_table(table.slice(part * size, size), path)
        os.utime(path, (5_000_000 + part, 5_000_000 + part))
        if part % 2:
            got = {n: getattr(streaming, n)(spark, str(folder), f"{scratch}/{n}", glob="*.parquet", files_per_batch=1) for n in names}
    assert _rows(got["stream_cdc_routing"]) == _rows(jobs.cdc_routing_job(spark, root, f"{scratch}/batch-r"))
    assert _rows(got["stream_user_dimension"]) == _rows(feed.users_latest(spark, root).drop("versions"))
    facts = got["stream_order_facts"]
    assert _rows(facts) == _rows(jobs.order_facts_job(spark, root, f"{scratch}/batch-o").select(*facts.columns))
    must = sale_plans.sale_rows(spark, root).filter(F.col("user_first_seen") <= F.col("sale_ts"))
    assert {r.order_detail_id for r in must.collect()} <= {r.order_detail_id for r in got["stream_sale_detail"].collect()}


def test_live_streams_run_until_stopped(spark, data_dir, scratch):
    """Each stream starts on an empty folder, takes two files that land one after the other, and stops."""
    names = ["stream_log_intake", "stream_order_facts", "stream_user_dimension", "stream_cdc_routing"]
    for name in names:
        table = "app_logs" if name == "stream_log_intake" else "change_feed"
        rows = pq.read_table(f"{data_dir}/odd/{table}.parquet").slice(0, 600)
        folder = Path(scratch) / f"landing-{name}"
        folder.mkdir()
        run = lambda **how: getattr(streaming, name)(spark, str(folder), f"{scratch}/{name}", glob="*.parquet", **how)
        assert run().count() == 0
        query = run(trigger={"processingTime": "0 seconds"})
        for part in range(2):
            staged = Path(scratch) / f"{name}-{part}"
            pq.write_table(rows.slice(part * 300, 300), staged)
            staged.rename(folder / f"{part}.parquet")
            query.processAllAvailable()
        query.stop()
        assert query.exception() is None
        got = run()
        once = Path(scratch) / f"once-{name}"
        once.mkdir()
        pq.write_table(rows, once / "all.parquet")
        want = getattr(streaming, name)(spark, str(once), f"{scratch}/once-out-{name}", glob="*.parquet")
        assert got.count() > 0 and _rows(got) == _rows(want)
