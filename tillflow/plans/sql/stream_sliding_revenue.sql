SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, region_id, count(*) AS total_orders,
       sum(sales_amount)::BIGINT AS total_revenue, avg(sales_amount) AS aov
FROM (SELECT *, date_trunc('hour', event_time) - to_hours(unnest(range(24))) AS window_start FROM sales)
WHERE window_end <= (SELECT max(event_time) FROM sales) - INTERVAL 2 HOUR
GROUP BY window_start, region_id
