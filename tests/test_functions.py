"""Column expressions on small hand-made values, odd ones included."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.functions.json import field_present, field_text, nonempty_string, parse_object
from shoplens.functions.numbers import change_pct, money, truncated_share
from shoplens.functions.text import holds_all, mask_phone, query_tokens, tokens
from shoplens.operators.intake import stamped_record, topic_of
from shoplens.operators.sales import age_on


def one(spark, values, schema, expr):
    return [r[0] for r in spark.createDataFrame(values, schema).select(expr).collect()]


def test_parse_object_accepts_only_one_whole_object(spark):
    texts = [
        '{"a":1}', ' {"a":1}\n', "{}", '{"a":1} trailing', '{"a":1}]', '{"a":1},{"b":2}', "[1,2]", "12",
        '"s"', '{"type":"sta', "", None, '{"a":{"b":[1,2]}}',
    ]
    got = one(spark, [(t,) for t in texts], "t string", parse_object(F.col("t")).isNotNull())
    assert got == [True, True, True, False, False, False, False, False, False, False, False, False, True]


def test_field_text_keeps_numbers_as_digits_and_nulls(spark):
    body = '{"mid":"m1","itemid":42,"q":"42","n":null,"e":""}'
    df = spark.createDataFrame([(body,)], "b string").select(parse_object(F.col("b")).alias("o"))
    r = df.select(
        *[field_text(F.col("o"), k).alias(k) for k in ["mid", "itemid", "q", "n", "missing"]],
        field_present(F.col("o"), "n").alias("has_n"),
        field_present(F.col("o"), "missing").alias("has_missing"),
        nonempty_string(F.col("o"), "mid").alias("mid_ok"),
        nonempty_string(F.col("o"), "itemid").alias("item_is_str"),
        nonempty_string(F.col("o"), "e").alias("e_ok"),
    ).first()
    assert (r.mid, r.itemid, r.q, r.n, r.missing) == ("m1", "42", "42", None, None)
    assert (r.has_n, r.has_missing, r.mid_ok, r.item_is_str, r.e_ok) == (True, False, True, False, False)


def test_route_by_exact_type(spark):
    bodies = ['{"type":"startup"}', '{"type":"Startup"}', '{"type":" startup"}', "{}", '{"type":null}', '{"type":5}']
    got = one(spark, [(b,) for b in bodies], "b string", topic_of(parse_object(F.col("b"))))
    assert got == ["start", "event", "event", "event", "event", "event"]


def test_stamp_replaces_client_ts_and_keeps_the_rest(spark):
    body = '{"ts":1,"mid":"m","itemid":7,"ext":{"k":[1,"x"]},"uid":null}'
    when = dt.datetime(2024, 3, 4, 1, 2, 3, 456000)
    df = spark.createDataFrame([(body, when)], "b string, t timestamp")
    rec = df.select(stamped_record(parse_object(F.col("b")), F.col("t"))).first()[0]
    assert json.loads(rec) == {"ts": 1709514123456, "mid": "m", "itemid": 7, "ext": {"k": [1, "x"]}, "uid": None}


def test_money_reads_plain_numbers_only(spark):
    texts = ["12.5", "0", "-3.10", "12.345", "", "NaN", "n/a", "12,50", "1e3", None]
    got = one(spark, [(t,) for t in texts], "t string", money(F.col("t")))
    assert got == [Decimal("12.50"), Decimal("0.00"), Decimal("-3.10"), Decimal("12.35"), None, None, None, None, None, None]


def test_mask_phone(spark):
    got = one(spark, [("13800001234",), ("12",), ("",), (None,)], "t string", mask_phone(F.col("t")))
    assert got == ["1380*******", "12*******", None, None]


def test_truncated_share(spark):
    rows = [(2, 3), (1, 3), (1, 1), (0, 0), (0, 5)]
    got = one(spark, rows, "n long, t long", truncated_share(F.col("n"), F.col("t")))
    assert got == [66.6, 33.3, 100.0, 0.0, 0.0]


def test_change_pct_rounds_half_up_and_skips_zero(spark):
    rows = [(110, 100), (1, 3), (5, 0), (2, 8)]
    got = one(spark, rows, "a long, b long", change_pct(F.col("a"), F.col("b")))
    assert got == [10.0, -66.67, None, -75.0]


def test_tokens_split_han_and_letters(spark):
    got = one(spark, [("Red  Widget 醋果面x2 É-9",)], "s string", tokens(F.col("s")))
    assert got == [["red", "widget", "醋", "果", "面", "x2", "é", "9"]]


def test_keyword_match_needs_every_token(spark):
    wanted = {k: query_tokens(F.lit(k)) for k in ["widget red", "wid", "red gear", "", "  ", "RED"]}
    df = spark.createDataFrame([("Red Widget",)], "s string").select(tokens(F.col("s")).alias("t"))
    r = df.select(*[holds_all(F.col("t"), q).alias(f"k{i}") for i, q in enumerate(wanted.values())]).first()
    assert list(r) == [True, False, False, False, False, True]


def test_age_uses_365_day_years(spark):
    rows = [(dt.date(2004, 1, 5), dt.date(2024, 1, 1)), (dt.date(2000, 1, 1), dt.date(2000, 1, 1))]
    got = one(spark, rows, "b date, d date", age_on(F.col("b"), F.col("d")))
    assert got == [20, 0]
