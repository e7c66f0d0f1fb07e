"""Orders that were not paid in time, from a feed in parts."""

import datetime as dt
import os
from pathlib import Path

import pyarrow.parquet as pq
from compare import duck, rows_of_duck, rows_of_spark
from rows import feed

from shoplens import streaming
from shoplens.plans.checks import expected_sql

NOON = dt.datetime(2024, 3, 5, 12)


def test_the_report_follows_the_clock_and_late_payments(spark, scratch):
    """Made-up orders: nothing but the clock ends their time, and a payment made in time arrives last."""
    at = lambda minutes: NOON + dt.timedelta(minutes=minutes)
    order = lambda i, minutes: {"id": i, "total_amount": "2.5", "create_time": "2024-03-05 12:00:00", "expire_time": str(at(minutes))}
    paid = lambda i: {"id": i, "order_status": "1002"}
    steps = [
        [(1, at(0), "order_info", "INSERT", [order("a", 15), order("b", 90), {**order("c", 20), "expire_time": "soon"}])],
        [(2, at(16), "user_info", "INSERT", [{"id": "u"}])],
        [(3, at(95), "order_info", "UPDATE", [paid("b")]), (4, at(15), "order_info", "UPDATE", [paid("a")])],
        [(5, at(99), "order_info", "INSERT", [order("b", 300)])],
    ]
    seen = []
    for part, entries in enumerate(steps):
        feed(spark, entries).coalesce(1).write.parquet(f"{scratch}/feed/{part}")
        rows = streaming.stream_unpaid_orders(spark, f"{scratch}/feed/*", f"{scratch}/out", glob="*.parquet").collect()
        seen.append({r.order_id: r.paid_at for r in rows})
    assert seen == [{}, {"a": None}, {"b": at(95)}, {}]


def test_parts_and_restarts_change_nothing(spark, data_dir, scratch):
    root, folder = str(data_dir / "odd"), Path(scratch) / "feed"
    folder.mkdir()
    table = pq.read_table(f"{root}/change_feed.parquet")
    size = -(-table.num_rows // 4)
    for part in range(4):
        pq.write_table(table.slice(part * size, size), folder / f"{part}.parquet")
        os.utime(folder / f"{part}.parquet", (5_000_000 + part, 5_000_000 + part))
        if part % 2:
            got = streaming.stream_unpaid_orders(spark, str(folder), f"{scratch}/out", glob="*.parquet", files_per_batch=1)
    _, want = rows_of_duck(duck(root), expected_sql()["stream_unpaid_orders"])
    assert want and rows_of_spark(got) == want
