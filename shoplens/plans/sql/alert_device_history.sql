, ev AS (SELECT *, ms // 3000 AS pane FROM events),
w AS (SELECT mid, unnest(range(pane - 99, pane + 1)) AS start, uid, uid_ok, evid, itemid FROM ev),
agg AS (
  SELECT mid, start,
         list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon' AND uid_ok))) AS uids,
         list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL))) AS item_ids,
         coalesce(bool_or(evid = 'clickItem'), false) AS clicked
  FROM w GROUP BY mid, start
),
alerting AS (SELECT * FROM agg WHERE len(uids) >= 3 AND NOT clicked),
last AS (
  SELECT * FROM (
    SELECT *, start * 3000 + 300000 AS end_ms,
           row_number() OVER (PARTITION BY mid, (start * 3000 + 300000) // 60000 ORDER BY start DESC) AS rn
    FROM alerting) WHERE rn = 1
),
acts AS (
  SELECT l.mid, l.end_ms, list(e.evid ORDER BY e.ingest_ts, e.seq) AS events
  FROM last l JOIN ev e ON e.mid = l.mid AND e.pane BETWEEN l.start AND l.start + 99
  GROUP BY l.mid, l.end_ms
),
alerts_out AS (
  SELECT l.mid || '_' || CAST(l.end_ms // 60000 AS VARCHAR) AS alert_id, l.mid, l.uids, l.item_ids, a.events, l.end_ms AS ts
  FROM last l JOIN acts a ON a.mid = l.mid AND a.end_ms = l.end_ms
)
SELECT mid, count(*) AS alerts, count(DISTINCT CAST(make_timestamp(ts * 1000) AS DATE)) AS alert_days,
       CAST(len(list_distinct(flatten(list(uids)))) AS BIGINT) AS accounts,
       make_timestamp(min(ts) * 1000) AS first_alert, make_timestamp(max(ts) * 1000) AS last_alert
FROM alerts_out GROUP BY mid
