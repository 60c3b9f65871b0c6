SELECT event_time::DATE AS date, date_trunc('hour', event_time)::TIMESTAMP AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, region_id, city,
       count(*) AS total_orders, count(DISTINCT product_id) AS uniq_prods_sold,
       sum(quantity)::BIGINT AS total_units_sold, sum(sales_amount)::BIGINT AS total_revenue,
       avg(sales_amount) AS aov, avg(quantity) AS avg_uts_per_order
FROM sales JOIN cities USING (region_id)
WHERE event_time IS NOT NULL
GROUP BY date, window_start, region_id, city
