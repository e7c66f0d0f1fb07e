, ev AS (SELECT *, ms // 3000 AS pane FROM events),
w AS (SELECT mid, unnest(range(pane - 99, pane + 1)) AS start, uid, uid_ok, evid, itemid FROM ev)
SELECT mid, make_timestamp(start * 3000000) AS window_start, make_timestamp(start * 3000000 + 300000000) AS window_end,
       count(DISTINCT uid) FILTER (WHERE evid = 'coupon' AND uid_ok) AS coupon_uids,
       count(DISTINCT itemid) FILTER (WHERE evid = 'coupon') AS coupon_items,
       count(*) AS events, coalesce(bool_or(evid = 'clickItem'), false) AS clicked
FROM w GROUP BY mid, start
