"""Row versions over time, products per day and basket pairs on feeds made up for these tests."""

import datetime as dt
import itertools
import json

from rows import feed

from shoplens.operators import history
from shoplens.plans import jobs
from shoplens.sources.tables import table_path

NOON = dt.datetime(2024, 3, 5, 12)


def test_past_states_are_read_back_whatever_the_order_of_arrival(spark):
    user = lambda **fields: {"id": "1", **fields}
    steps = [
        (0, "INSERT", user(name="a", level="1")), (0, "UPDATE", user(name="a", level=None)), (30, "UPDATE", user(name="b", city="")),
        (50, "DELETE", user(name="b", city="")), (80, "INSERT", user(name="c")),
    ]
    entries = [(i, NOON + dt.timedelta(hours=h), "user_info", op, [image, "{broken"]) for i, (h, op, image) in enumerate(steps)]
    found = history.row_history(feed(spark, entries[::-1] + entries[1:3])).orderBy("version").collect()
    assert [r.changed for r in found] == [["id", "level", "name"], ["level"], ["city", "name"], [], ["city", "name"]]
    assert [r.is_current for r in found] == [False] * 4 + [True]
    assert [r.valid_to for r in found[:-1]] == [r.valid_from for r in found[1:]] and found[-1].valid_to is None
    table = spark.createDataFrame(found)
    at = lambda hours: [json.loads(r.record)["name"] for r in history.as_of(table, "user_info", NOON + dt.timedelta(hours=hours)).collect()]
    assert [at(h) for h in (-1, 0, 29, 30, 49, 50, 79, 80)] == [[], ["a"], ["a"], ["b"], ["b"], [], [], ["c"]]


def test_versions_are_never_gathered_in_one_place(spark):
    plan = history.row_history(feed(spark, [(1, NOON, "user_info", "INSERT", [{"id": "1"}])]))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_product_sales_follow_an_order_to_its_new_day(spark, scratch):
    """The second slice of the feed moves the first order to another day; the third brings back an old version of it, late."""

    def run(entries):
        feed(spark, entries).write.mode("overwrite").parquet(table_path(scratch, "change_feed"))
        rows = jobs.sku_sales_job(spark, scratch, f"{scratch}/out").collect()
        return sorted((r.dt.day, r.sku_id, r.lines, r.units, r.amount, r.flash_share) for r in rows)

    order = lambda i, day: {"id": i, "user_id": "u", "total_amount": "9", "create_time": f"2024-03-0{day} 10:00:00"}
    line = lambda i, order_id, sku, n: {"id": i, "order_id": order_id, "sku_id": sku, "order_price": "2.50", "sku_num": n}
    at = lambda minutes: NOON + dt.timedelta(minutes=minutes)
    lines = (3, at(0), "order_detail", "INSERT", [line("l1", "a", "1", "2"), line("l2", "b", "8", "x"), line("l3", "b", "8", "4")])
    first = [(1, at(0), "user_info", "INSERT", [{"id": "u"}]), (2, at(0), "order_info", "INSERT", [order("a", 1), order("b", 2)]), lines]
    before = [(1, "1", 1, 2, 5.0, 1.0), (2, "8", 2, 4, 10.0, 0.0)]
    assert run(first) == run(first) == before
    moved = [*first, (4, at(5), "order_info", "INSERT", [order("a", 2)])]
    after = [(2, "1", 1, 2, 5.0, 1 / 3), (2, "8", 2, 4, 10.0, 1 / 3)]
    assert run(moved) == after
    assert run(first) == after
