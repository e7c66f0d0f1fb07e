"""Erasure of deleted users, on a feed made up for this test."""

import datetime as dt
from pathlib import Path

from rows import feed

from shoplens.plans.erasure import user_erasure_job
from shoplens.sources.tables import table_path

NOON = dt.datetime(2024, 3, 5, 12)


def test_erased_values_leave_the_files_and_do_not_come_back(spark, scratch):
    user = lambda i: {"id": i, "gender": "F", "login_name": f"name-{i}", "birthday": "1990-01-01"}
    order = lambda i, who, day: {
        "id": i, "user_id": who, "consignee": f"name-{who}", "total_amount": "9", "create_time": f"2024-03-0{day} 10:00:00",
    }
    line = lambda i, order_id: {"id": i, "order_id": order_id, "sku_id": "1", "order_price": "9", "sku_num": "1"}
    at = lambda hours: NOON + dt.timedelta(hours=hours)
    first = [
        (1, at(0), "user_info", "INSERT", [user("u1"), user("u2")]),
        (2, at(0), "order_info", "INSERT", [order("a", "u1", 1), order("b", "u2", 2), order("c", "u2", 1)]),
        (3, at(0), "order_detail", "INSERT", [line("l1", "a"), line("l2", "b")]),
    ]

    def run(entries):
        feed(spark, entries).write.mode("overwrite").parquet(table_path(scratch, "change_feed"))
        rows = user_erasure_job(spark, scratch, f"{scratch}/out").collect()
        assert sum(r.total_amount for r in rows) == 27
        return {r.id: r.consignee for r in rows if not r.erased}

    def files(folder):
        return {f for f in Path(scratch, "out", folder).rglob("*.parquet")}

    def stored(folder):
        return " ".join(str(r) for r in spark.read.parquet(f"{scratch}/out/{folder}").collect())

    everyone = {"a": "name-u1", "b": "name-u2", "c": "name-u2"}
    assert run(first) == everyone
    day_two = files("orders/create_date=2024-03-02") | files("sales/dt=2024-03-02")
    assert run([(4, at(1), "user_info", "DELETE", [user("u1")])]) == {"b": "name-u2", "c": "name-u2"}
    assert run(first) == {"b": "name-u2", "c": "name-u2"}
    assert day_two == files("orders/create_date=2024-03-02") | files("sales/dt=2024-03-02")
    for folder in ("orders", "sales", "users"):
        assert "u1" not in stored(folder) and "u2" in stored(folder)
    run([(5, at(2), "user_info", "DELETE", [user("u2")])])
    assert "u2" not in stored("users")
    assert run([*first, (6, at(3), "user_info", "INSERT", [user("u1")])]) == {"a": "name-u1"}
