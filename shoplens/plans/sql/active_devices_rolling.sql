WITH seen AS (SELECT DISTINCT date_trunc('hour', t) AS h, mid FROM activity),
hours AS (SELECT DISTINCT h FROM seen)
SELECT hours.h AS hour_start,
       CAST(count(DISTINCT mid) FILTER (seen.h > hours.h - INTERVAL 24 HOUR) AS DOUBLE) AS last_24h,
       CAST(count(DISTINCT mid) FILTER (seen.h > hours.h - INTERVAL 168 HOUR) AS DOUBLE) AS last_7d,
       CAST(count(DISTINCT mid) AS DOUBLE) AS last_30d
FROM hours JOIN seen ON seen.h <= hours.h AND seen.h > hours.h - INTERVAL 720 HOUR
GROUP BY hours.h
