"""Expected-result SQL of the queries, for checking them against an independent engine.

Each ``sql/<query>.sql`` file states, in DuckDB SQL over views named like the
raw tables (``app_logs``, ``change_feed``, ``search_requests``, ``provinces``),
what one query returns with its default parameters. Times are returned as UTC
timestamps without a zone, as Spark returns them with its clock on UTC. The building blocks they
share (parsed logs, launches, valid orders, the sale table, ...) are the
common table expressions below; ``expected_sql`` puts them in front of every
query. DuckDB only evaluates the ones a query uses.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

#: Money text: a plain decimal number rounded to 2 places, else null.
_MONEY = "CASE WHEN regexp_full_match({x}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)\\s*') THEN TRY_CAST(trim({x}) AS DECIMAL(18,2)) END"
#: Text of a field of an after-image, an empty string read as null.
_TEXT = "nullif(json_extract_string(record, '$.{f}'), '')"

ORDER_TEXT_FIELDS = [
    "id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status", "payment_way", "user_id",
    "img_url", "expire_time", "delivery_address", "operate_time", "tracking_no", "parent_order_id", "out_trade_no",
    "trade_body",
]

COMMON = f"""
logs_utc AS (
  SELECT seq, timezone('UTC', ingest_ts) AS ingest_ts, collector, body FROM app_logs
),
feed_utc AS (
  SELECT * REPLACE (timezone('UTC', ingest_ts) AS ingest_ts, timezone('UTC', execute_ts) AS execute_ts) FROM change_feed
),
logs_ok AS (
  SELECT seq, ingest_ts, collector, body, ingest_ts AS t
  FROM logs_utc WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
launches AS (
  SELECT seq, ingest_ts, t, CAST(t AS DATE) AS log_date, strftime(t, '%H') AS log_hour,
         json_extract_string(body, '$.mid') AS mid, json_extract_string(body, '$.uid') AS uid,
         coalesce(json_type(body, '$.uid') = 'VARCHAR' AND length(json_extract_string(body, '$.uid')) > 0, false) AS uid_ok,
         body
  FROM logs_ok
  WHERE coalesce(json_extract_string(body, '$.type') = 'startup', false)
    AND coalesce(json_type(body, '$.mid') = 'VARCHAR' AND length(json_extract_string(body, '$.mid')) > 0, false)
),
first_launch AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ingest_ts, seq) AS rn,
           count(*) OVER (PARTITION BY log_date, mid) AS launches
    FROM launches) WHERE rn = 1
),
activity AS (
  SELECT t, CAST(t AS DATE) AS log_date, strftime(t, '%H') AS log_hour, json_extract_string(body, '$.mid') AS mid
  FROM logs_ok
  WHERE coalesce(json_type(body, '$.mid') = 'VARCHAR' AND length(json_extract_string(body, '$.mid')) > 0, false)
),
events AS (
  SELECT seq, ingest_ts, t, json_extract_string(body, '$.mid') AS mid, json_extract_string(body, '$.uid') AS uid,
         coalesce(length(json_extract_string(body, '$.uid')) > 0, false) AS uid_ok,
         json_extract_string(body, '$.evid') AS evid, json_extract_string(body, '$.itemid') AS itemid,
         epoch_ms(ingest_ts) AS ms
  FROM logs_ok
  WHERE NOT coalesce(json_extract_string(body, '$.type') = 'startup', false)
    AND coalesce(json_type(body, '$.mid') = 'VARCHAR' AND length(json_extract_string(body, '$.mid')) > 0, false)
),
feed_entries AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY ingest_ts, log_file, log_pos) AS rn
    FROM feed_utc WHERE database = 'shop_db' AND entry_type = 'ROWDATA') WHERE rn = 1
),
feed_elements AS (
  SELECT entry_id, ingest_ts, table_name, op, generate_subscripts(rows, 1) - 1 AS pos, unnest(rows) AS record
  FROM feed_entries
),
parsed_elements AS (
  SELECT * FROM feed_elements WHERE CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END
),
order_images AS (
  SELECT entry_id, CAST(pos AS INTEGER) AS pos, ingest_ts, record,
         {", ".join(_TEXT.format(f=f) + " AS " + f for f in ORDER_TEXT_FIELDS)},
         {_MONEY.format(x="json_extract_string(record, '$.total_amount')")} AS total_amount,
         CASE WHEN regexp_full_match(json_extract_string(record, '$.create_time'), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
              THEN try_strptime(json_extract_string(record, '$.create_time'), '%Y-%m-%d %H:%M:%S') END AS create_time
  FROM parsed_elements WHERE table_name = 'order_info' AND op = 'INSERT'
),
valid_orders AS (
  SELECT * EXCLUDE (rn), CAST(create_time AS DATE) AS create_date, strftime(create_time, '%H') AS create_hour FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, pos DESC) AS rn
    FROM order_images WHERE id IS NOT NULL AND total_amount IS NOT NULL AND create_time IS NOT NULL) WHERE rn = 1
),
line_images AS (
  SELECT entry_id, CAST(pos AS INTEGER) AS pos, ingest_ts, record,
         {", ".join(_TEXT.format(f=f) + " AS " + f for f in ["id", "order_id", "sku_id", "sku_name", "img_url"])},
         {_MONEY.format(x="json_extract_string(record, '$.order_price')")} AS order_price,
         CASE WHEN regexp_full_match(json_extract_string(record, '$.sku_num'), '\\s*[+-]?\\d+\\s*')
              THEN TRY_CAST(trim(json_extract_string(record, '$.sku_num')) AS INTEGER) END AS sku_num
  FROM parsed_elements WHERE table_name = 'order_detail' AND op = 'INSERT'
),
lines_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, pos DESC) AS rn
    FROM line_images WHERE id IS NOT NULL) WHERE rn = 1
),
priced_lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, pos DESC) AS rn
    FROM line_images WHERE id IS NOT NULL AND order_price IS NOT NULL) WHERE rn = 1
),
user_versions AS (
  SELECT entry_id, CAST(pos AS INTEGER) AS pos, ingest_ts, op,
         {", ".join(_TEXT.format(f=f) + " AS " + f for f in ["id", "login_name", "user_level", "gender"])},
         CASE WHEN regexp_full_match(json_extract_string(record, '$.birthday'), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
              THEN CAST(try_strptime(json_extract_string(record, '$.birthday'), '%Y-%m-%d') AS DATE) END AS birthday
  FROM parsed_elements WHERE table_name = 'user_info' AND op IN ('INSERT', 'UPDATE')
    AND nullif(json_extract_string(record, '$.id'), '') IS NOT NULL
),
users_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, pos DESC) AS rn,
           count(*) OVER (PARTITION BY id) AS versions, min(ingest_ts) OVER (PARTITION BY id) AS first_seen
    FROM user_versions) WHERE rn = 1
),
matched AS (
  SELECT l.id AS order_detail_id, l.order_id, l.sku_id, l.sku_name, l.order_price, l.ingest_ts AS line_ts,
         o.ingest_ts AS order_ts, o.order_status, o.create_time, o.create_date, o.user_id
  FROM priced_lines l JOIN valid_orders o ON l.order_id = o.id
   AND l.ingest_ts BETWEEN o.ingest_ts - INTERVAL 3600 SECOND AND o.ingest_ts + INTERVAL 3600 SECOND
),
sale_left AS (
  SELECT m.order_detail_id, m.order_id, m.order_status, m.create_time, m.user_id, m.sku_id,
         u.gender AS user_gender, CAST(floor(date_diff('day', u.birthday, m.create_date) / 365) AS INTEGER) AS user_age,
         u.user_level, CAST(m.order_price AS DOUBLE) AS sku_price, m.sku_name, m.create_date AS dt,
         greatest(m.line_ts, m.order_ts) AS sale_ts, u.first_seen AS user_first_seen, u.id AS u_id
  FROM matched m LEFT JOIN users_latest u ON m.user_id = u.id
),
sale_wide AS (
  SELECT * FROM sale_left WHERE u_id IS NOT NULL
),
sale_tokens AS (
  SELECT *, regexp_extract_all(regexp_replace(lower(sku_name), '(\\p{{Han}})', ' \\1 ', 'g'), '[\\p{{L}}\\p{{N}}]+') AS tokens
  FROM sale_wide
)"""


def expected_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, one entry per ``sql/<name>.sql`` file, shared blocks in front."""
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        body = path.read_text().strip()
        if body.upper().startswith("WITH "):
            body = "," + body[5:]
        out[path.stem] = f"WITH RECURSIVE {COMMON.strip()}\n{body}"
    return out
