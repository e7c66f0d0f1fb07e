, o AS (SELECT * EXCLUDE (rn) FROM (SELECT id, parent_order_id AS parent, row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, pos DESC) AS rn
        FROM order_images WHERE id IS NOT NULL) WHERE rn = 1),
walk AS (
  SELECT id, id AS cur, 0 AS depth, [id] AS seen, false AS cyc FROM o
  UNION ALL
  SELECT w.id, p.id, w.depth + 1, list_append(w.seen, p.id), list_contains(w.seen, p.id)
  FROM walk w JOIN o c ON c.id = w.cur JOIN o p ON p.id = c.parent
  WHERE NOT w.cyc
),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY depth DESC) AS r FROM walk) WHERE r = 1)
SELECT l.id,
       CASE WHEN l.cyc THEN NULL ELSE l.cur END AS root_id,
       CASE WHEN l.cyc THEN NULL ELSE CAST(l.depth AS INTEGER) END AS depth,
       CASE WHEN l.cyc THEN false ELSE c.parent IS NOT NULL END AS dangling
FROM last l JOIN o c ON c.id = l.cur
