"""Keyed tables and day-partitioned writes: retries and replays leave the table as read unchanged."""

from pyspark.sql import functions as F

from shoplens.sources import sinks
from shoplens.sources.sinks import KeyedTable, overwrite_partitions


def _rows(spark, rows):
    return spark.createDataFrame(rows, "id string, pos long, v string, day string")


def test_retried_batch_and_replayed_records_change_nothing(spark, scratch):
    table = KeyedTable(f"{scratch}/t", ["id"], ["pos"], ["day"])
    first = _rows(spark, [("a", 1, "a1", "d1"), ("b", 1, "b1", "d1")])
    second = _rows(spark, [("a", 2, "a2", "d1"), ("c", 1, "c1", "d2")])
    table.write_batch(first, 0)
    table.write_batch(second, 1)
    before = sorted(table.latest(spark).collect())
    table.write_batch(second, 1)
    table.write_batch(first)
    assert sorted(table.latest(spark).collect()) == before
    assert {r.id: r.v for r in before} == {"a": "a2", "b": "b1", "c": "c1"}


def test_compaction_keeps_the_latest_rows_and_later_batches_stay_visible(spark, scratch):
    table = KeyedTable(f"{scratch}/t", ["id"], ["pos"])
    table.write_batch(_rows(spark, [("a", 1, "a1", "d1"), ("a", 3, "a3", "d1")]))
    table.compact(spark)
    assert table.versions(spark).count() == 1
    table.write_batch(_rows(spark, [("a", 2, "older", "d1"), ("b", 1, "b1", "d1")]))
    assert {r.id: r.v for r in table.latest(spark).collect()} == {"a": "a3", "b": "b1"}
    table.compact(spark)
    table.compact(spark)
    assert {r.id: r.v for r in table.latest(spark).collect()} == {"a": "a3", "b": "b1"}


def test_upsert_stores_only_changed_rows_and_compacts_after_several_batches(spark, scratch):
    table = KeyedTable(f"{scratch}/t", ["id"], ["pos"], ["day"])
    rows = [("a", 1, None, "d1"), ("b", 1, "b1", "d1")]
    table.upsert(_rows(spark, [*rows, ("b", 0, "b0", "d1")]))
    table.upsert(_rows(spark, rows))
    assert table.versions(spark).count() == 2
    table.upsert(_rows(spark, [*rows, ("b", 2, "b2", "d1")]))
    assert table.versions(spark).count() == 3
    table.compact(spark, min_batches=3)
    assert table.snapshot_upto(spark) is None
    table.compact(spark, min_batches=2)
    assert {r.id: r.v for r in table.versions(spark).collect()} == {"a": None, "b": "b2"}


def test_compacting_the_history_takes_in_rewritten_batches(spark, scratch):
    table = KeyedTable(f"{scratch}/t", ["id"], ["pos"])
    table.write_batch(_rows(spark, [("a", 1, "a1", "d1")]), 3)
    table.compact_history(spark)
    table.write_batch(_rows(spark, [("a", 2, "a2", "d1")]), 3)
    table.compact_history(spark)
    assert [r.v for r in table.versions(spark).collect()] == ["a2"]


def test_rewriting_a_day_replaces_only_that_day(spark, scratch):
    path = f"{scratch}/days"
    overwrite_partitions(_rows(spark, [("a", 1, "x", "d1"), ("b", 1, "y", "d2")]), path, ["day"])
    overwrite_partitions(_rows(spark, [("a", 1, "x", "d1")]), path, ["day"])
    overwrite_partitions(_rows(spark, [("a", 1, "x", "d1")]), path, ["day"])
    got = sorted((r.id, r.day) for r in spark.read.parquet(path).collect())
    assert got == [("a", "d1"), ("b", "d2")]


def test_rows_stored_by_blocks_of_ids_are_read_alone(spark, scratch, monkeypatch):
    """A later batch opens no file of other blocks, and a row that moves to another part leaves the old one."""
    monkeypatch.setattr(sinks, "ID_BLOCK", 10)
    table = sinks.MovingTable(f"{scratch}/t", "day", ["pos"])
    rows = lambda ids, pos, day: _rows(spark, [(str(i), pos, f"v{pos}", day) for i in ids])
    like = rows([], 0, "")
    for batch in range(6):
        table.write(rows(range(10 * batch, 10 * batch + 10), 1, f"d{batch}"), batch)
    table.write(rows([3, 57], 2, "d9"), 6)
    table.write(rows([3], 0, "late"), 7)
    day = table.read(spark, like, {"d0"})
    assert sorted(int(r.id) for r in day.collect()) == [0, 1, 2, 4, 5, 6, 7, 8, 9]
    assert all("day=d0" in file for file in day.inputFiles())
    assert {r.id: r.v for r in table.read(spark, like, {"d9"}).collect()} == {"3": "v2", "57": "v2"}
    places = table.places.read(spark, like.select("id"), {"5"})
    assert all("id_block=5" in file for file in places.inputFiles()) and places.count() == 11
    assert table.read(spark, like).count() == 60
