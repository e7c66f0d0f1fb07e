, per AS (SELECT log_date, log_hour, CAST(count(*) AS DOUBLE) AS v FROM first_launch WHERE log_date IN (DATE '2024-03-10', DATE '2024-03-09') GROUP BY ALL)
SELECT (SELECT map_from_entries(list(struct_pack(k := log_hour, v := v))) FROM per WHERE log_date = DATE '2024-03-10') AS today,
       (SELECT map_from_entries(list(struct_pack(k := log_hour, v := v))) FROM per WHERE log_date = DATE '2024-03-09') AS yesterday
