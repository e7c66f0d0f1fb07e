"""Operators on small hand-made tables: the boundary cases of each rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rows import at, feed, logs
from shoplens.operators import activity, intake, orders, sales, users


def launch(mid, uid="u1"):
    return {"type": "startup", "mid": mid, "uid": uid}


def coupon(mid, uid, item=1):
    return {"type": "event", "mid": mid, "uid": uid, "evid": "coupon", "itemid": item}


def test_one_device_many_accounts_is_one_row_in_its_first_hour(spark):
    df = logs(spark, [(1, at("2024-01-02", "09:00:00"), launch("m1", "a")), (2, at("2024-01-02", "15:00:00"), launch("m1", "b"))])
    rows = activity.daily_active_devices(intake.launches(df)).collect()
    assert [(r.mid, r.uid, r.log_hour) for r in rows] == [("m1", "a", "09")]


@pytest.mark.parametrize("order", [[1, 2], [2, 1]])
def test_midnight_splits_days_whatever_the_arrival_order(spark, order):
    times = {1: at("2024-01-01", "23:59:59"), 2: at("2024-01-02", "00:00:01")}
    df = logs(spark, [(s, times[s], launch("m1")) for s in order])
    got = sorted((str(r.log_date), r.mid) for r in activity.daily_active_devices(intake.launches(df)).collect())
    assert got == [("2024-01-01", "m1"), ("2024-01-02", "m1")]


def test_earliest_launch_wins_with_seq_breaking_ties(spark):
    t = at("2024-01-02", "10:00:00")
    df = logs(spark, [(5, t, launch("m1", "late-seq")), (3, t, launch("m1", "early-seq")), (1, t + dt.timedelta(seconds=1), launch("m1", "x"))])
    r = activity.first_launches(intake.launches(df)).first()
    assert (r.seq, r.launches) == (3, 3)


def test_launch_needs_string_mid(spark):
    t = at("2024-01-02", "10:00:00")
    bodies = [launch(""), {"type": "startup", "mid": 7}, {"type": "startup"}, launch("ok"), '{"type":"startup","mid":"cut']
    df = logs(spark, [(i, t, b) for i, b in enumerate(bodies)])
    assert [r.mid for r in intake.launches(df).collect()] == ["ok"]


def test_hours_fill_to_24_and_sum_to_the_day(spark):
    df = logs(spark, [(i, at("2024-01-02", f"07:0{i}:00"), launch(f"m{i}")) for i in range(3)])
    series = activity.hourly_vs_day_before(intake.launches(df), dt.date(2024, 1, 2)).collect()
    assert len(series) == 24
    assert [(r.log_hour, r.today) for r in series if r.today] == [("07", 3)]
    assert sum(r.yesterday for r in series) == 0


def test_incremental_batch_drops_seen_keys(spark):
    day = "2024-01-02"
    df = logs(spark, [(1, at(day, "01:00:00"), launch("a")), (5, at(day, "02:00:00"), launch("a")), (6, at(day, "03:00:00"), launch("b"))])
    got = [(r.mid, r.seq) for r in activity.incremental(intake.launches(df), 5).collect()]
    assert got == [("b", 6)]


def test_approx_distinct_is_exact_for_small_groups(spark):
    df = spark.range(5000).select((F.col("id") % 3).alias("g"), (F.col("id") % 997).cast("string").alias("v"))
    got = {r.g: r.n for r in activity.approx_distinct(df, ["g"], "v", "n").collect()}
    assert got == {0: 997.0, 1: 997.0, 2: 997.0}


def _events(spark, rows):
    return intake.behaviour(logs(spark, rows))


def _shuffles(df):
    """Number of shuffles in the plan, which may hold no join."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    return plan.count("Exchange ")


CLAIM = (1, at("2024-01-01", "01:00:00"), coupon("m1", "a"))


def _order(oid, user, created="2024-01-01 10:00:00", amount="10.00"):
    return {"id": oid, "user_id": user, "total_amount": amount, "create_time": created, "order_status": "1001", "consignee_tel": ""}


def _line(lid, oid, price="5.00", name="Red Widget"):
    return {"id": lid, "order_id": oid, "sku_id": "1", "sku_name": name, "order_price": price, "sku_num": "1"}


def test_interval_join_bounds_are_inclusive(spark):
    t = at("2024-01-01", "10:00:00")
    s = dt.timedelta(seconds=1)
    f = feed(spark, [
        (1, t, "order_info", "INSERT", [_order("o1", "u1")]),
        (2, t - 3600 * s, "order_detail", "INSERT", [_line("l1", "o1")]),
        (3, t + 3600 * s, "order_detail", "INSERT", [_line("l2", "o1")]),
        (4, t + 3601 * s, "order_detail", "INSERT", [_line("l3", "o1")]),
    ])
    matched = sales.interval_join(sales.lines(f), orders.valid(f))
    assert sorted(r.l_id for r in matched.collect()) == ["l1", "l2"]
    reasons = {r.order_detail_id: r.reason for r in sales.unmatched(sales.lines(f), orders.valid(f)).collect()}
    assert reasons == {"l3": "too_late"}


def test_unknown_buyer_is_dropped_or_kept_with_left(spark):
    t = at("2024-01-01", "10:00:00")
    f = feed(spark, [
        (1, t, "order_info", "INSERT", [_order("o1", "nobody")]),
        (2, t, "order_detail", "INSERT", [_line("l1", "o1")]),
        (3, t, "user_info", "INSERT", [{"id": "u1", "gender": "F", "user_level": "1", "birthday": "2000-01-01"}]),
    ])
    matched = sales.interval_join(sales.lines(f), orders.valid(f))
    latest = users.latest(users.versions(f))
    assert sales.wide(matched, latest).count() == 0
    kept = sales.wide(matched, latest, "left").first()
    assert (kept.order_detail_id, kept.user_gender, kept.user_age) == ("l1", None, None)


def test_latest_user_version_wins_and_deletes_are_ignored(spark):
    t = at("2024-01-01", "10:00:00")
    f = feed(spark, [
        (2, t, "user_info", "UPDATE", [{"id": "u1", "user_level": "2"}]),
        (1, t, "user_info", "INSERT", [{"id": "u1", "user_level": "1"}]),
        (3, t, "user_info", "DELETE", [{"id": "u1", "user_level": "9"}]),
    ])
    r = users.latest(users.versions(f)).first()
    assert (r.user_level, r.versions) == ("2", 2)


def test_redelivered_entry_counts_once(spark):
    t = at("2024-01-01", "10:00:00")
    f = feed(spark, [(1, t, "order_info", "INSERT", [_order("o1", "u1")]), (1, t, "order_info", "INSERT", [_order("o1", "u1")])])
    assert orders.decoded(f).count() == 1


def test_root_resolution_follows_chains_and_stops_at_cycles(spark):
    pairs = [("a", None), ("b", "a"), ("c", "b"), ("d", "zz"), ("e", "d"), ("x", "y"), ("y", "x"), ("z", "x")]
    df = spark.createDataFrame(pairs, "id string, parent string")
    got = {r.id: (r.root_id, r.depth, r.dangling) for r in orders.resolve_roots(df).collect()}
    assert got == {
        "a": ("a", 0, False), "b": ("a", 1, False), "c": ("a", 2, False),
        "d": ("d", 0, True), "e": ("d", 1, True),
        "x": (None, None, False), "y": (None, None, False), "z": (None, None, False),
    }


def test_numbers_in_events_keep_their_digits_as_written(spark):
    body = '{"type": "event", "mid": "m", "pgid": 1.50, "npgid": 7, "itemid": "07", "uid": null, "os": 1e3, "evid": "a\\u0041"}'
    row = intake.decode_events(logs(spark, [(1, at("2024-01-02", "09:00:00"), body)])).first()
    assert (row.pgid, row.npgid, row.itemid, row.uid, row.os, row.evid, row.area) == ("1.50", "7", "07", None, "1e3", "aA", None)
