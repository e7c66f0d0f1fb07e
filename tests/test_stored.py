"""The live dashboard's stored day tables: late, moved and repeated rows, restarts, and reads of one day only."""

import datetime as dt
import json
import os
from pathlib import Path

import pyarrow.parquet as pq
from compare import duck, rows_of_duck, rows_of_spark
from rows import feed as change_feed

from shoplens import streaming
from shoplens.plans.checks import expected_sql
from shoplens.plans.stored import DayTables
from shoplens.sources.tables import SCHEMAS


def test_dashboard_equals_the_tables_whatever_the_batches(spark, data_dir, scratch):
    """Both feeds arrive in four parts, in file order, as streams with more columns than needed; the job restarts twice."""
    root, streams = str(data_dir / "odd"), {}
    for name in ("app_logs", "change_feed"):
        folder = Path(scratch) / name
        folder.mkdir()
        reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1)
        streams[name] = reader.parquet(str(folder)).selectExpr("1 AS more", "*")
    for part in range(4):
        for name in streams:
            table = pq.read_table(f"{root}/{name}.parquet")
            size = -(-table.num_rows // 4)
            path = Path(scratch) / name / f"{part}.parquet"
            pq.write_table(table.slice(part * size, size), path)
            os.utime(path, (5_000_000 + part, 5_000_000 + part))
        if part % 2:
            got = streaming.stream_dashboard_hourly(
                spark, root, f"{scratch}/out", logs=streams["app_logs"], feed=streams["change_feed"]
            )
    _, want = rows_of_duck(duck(root), expected_sql()["stream_dashboard_hourly"])
    assert rows_of_spark(got) == want
    day = DayTables(f"{scratch}/out/data").hourly(spark, "2024-03-10")
    assert rows_of_spark(day) == [row for row in want if row[0] == "2024-03-10"]
    files = day.inputFiles()
    assert files and all("dt=2024-03-10" in file for file in files)


def test_an_order_that_changes_its_day_counts_once(spark, scratch):
    """Made-up versions of one order; the third batch is written twice, the last brings an old version late."""
    tables = DayTables(scratch)
    noon = dt.datetime(2024, 3, 5, 12)

    def version(entry, day, amount):
        image = json.dumps({"id": "7", "total_amount": amount, "create_time": f"2024-03-0{day} 10:00:00"})
        return change_feed(spark, [(entry, noon, "order_info", "INSERT", [image])])

    seen = []
    for batch, rows in [(0, version(2, 1, "5")), (1, version(4, 2, "6")), (2, version(6, 1, "7")), (2, version(6, 1, "7")), (3, version(3, 3, "1"))]:
        tables.add_feed(rows, batch)
        seen.append([(r.dt.day, r.order_amount) for r in tables.hourly(spark, every_day=True).collect()])
    assert seen == [[(1, 5.0)], [(2, 6.0)], [(1, 7.0)], [(1, 7.0)], [(1, 7.0)]]
    assert tables.hourly(spark).collect() == []
