"""Active devices of any range of hours from sketches that are taken in slice by slice."""

import datetime as dt

from pyspark.sql import functions as F

from shoplens.operators import intake, sketches
from shoplens.plans import rolling
from shoplens.sources.tables import read_table, table_path


def test_slices_and_repeats_count_like_one_run(spark, data_dir, scratch):
    logs = read_table(spark, str(data_dir / "sf0.001"), "app_logs")
    middle = logs.agg(F.max("seq")).first()[0] // 2
    for name, part in (("a", logs.filter(F.col("seq") <= middle)), ("b", logs.filter(F.col("seq") > middle)), ("all", logs)):
        part.write.parquet(table_path(f"{scratch}/{name}", "app_logs"))
    for name in ("a", "b", "a"):
        got = rolling.active_devices_job(spark, f"{scratch}/{name}", f"{scratch}/out")
    assert sorted(got.collect()) == sorted(rolling.active_devices_job(spark, f"{scratch}/all", f"{scratch}/whole").collect())
    first, end = dt.datetime(2024, 3, 6, 5), dt.datetime(2024, 3, 8, 2)
    exact = intake.activity(logs).filter((F.col("ingest_ts") >= str(first)) & (F.col("ingest_ts") < str(end))).select("mid").distinct().count()
    assert rolling.active_between(spark, f"{scratch}/out", first, end).first()[0] == exact > 0
    assert rolling.active_between(spark, f"{scratch}/out", dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1)).first()[0] == 0


def test_estimates_of_many_devices_are_close(spark):
    """60,000 made-up devices in three hours far apart, half of them in every one."""
    rows = spark.range(60_000).select(F.col("id").cast("string").alias("mid"), F.explode(F.array(*map(F.lit, (0, 100, 700)))).alias("h"))
    rows = rows.filter("h = 0 OR mid % 2 = 0").select("mid", (F.lit("2024-03-01").cast("timestamp") + F.make_dt_interval(F.lit(0), "h")).alias("ingest_ts"))
    found = [tuple(r)[1:] for r in sketches.rolling(sketches.hour_sketches(rows)).orderBy("hour_start").collect()]
    want = [(60_000,) * 3, (30_000, 60_000, 60_000), (30_000, 30_000, 60_000)]
    assert all(abs(a - b) <= 0.05 * b for got, exact in zip(found, want) for a, b in zip(got, exact)) and len(found) == 3
