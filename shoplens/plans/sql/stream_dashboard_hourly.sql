SELECT coalesce(a.dt, o.dt) AS dt, coalesce(a.hour, o.hour) AS hour, coalesce(active_devices, 0) AS active_devices,
       coalesce(orders, 0) AS orders, coalesce(order_amount, 0) AS order_amount
FROM (SELECT log_date AS dt, log_hour AS hour, count(*) AS active_devices FROM first_launch GROUP BY ALL) a
FULL JOIN (
  SELECT create_date AS dt, create_hour AS hour, count(*) AS orders, CAST(sum(total_amount) AS DOUBLE) AS order_amount
  FROM valid_orders GROUP BY ALL) o ON a.dt = o.dt AND a.hour = o.hour
