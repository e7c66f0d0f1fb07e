"""Builders of small raw tables for tests."""

from __future__ import annotations

import datetime as dt
import json

from shoplens.sources.tables import APP_LOGS, CHANGE_FEED

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def at(day: str, clock: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day}T{clock}")


def logs(spark, rows):
    """rows: (seq, ingest_ts, body) where body is a dict (encoded) or a raw string."""
    data = [(s, t, "c1", b if isinstance(b, str) or b is None else json.dumps(b)) for s, t, b in rows]
    return spark.createDataFrame(data, APP_LOGS)


def feed(spark, entries):
    """entries: (entry_id, ingest_ts, table, op, [row dict or raw string, ...])."""
    data = []
    for i, (eid, ts, table, op, images) in enumerate(entries):
        texts = [x if isinstance(x, str) else json.dumps(x) for x in images]
        data.append((eid, "binlog.000001", i * 100, ts, ts, "shop_db", table, "ROWDATA", op, texts))
    return spark.createDataFrame(data, CHANGE_FEED)
