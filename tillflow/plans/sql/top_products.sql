SELECT week_start_date, region_id,
       row_number() OVER (PARTITION BY week_start_date, region_id ORDER BY total_revenue DESC, product_id)::INTEGER
           AS place,
       product_id, total_orders, total_units_sold, total_revenue
FROM (SELECT date_trunc('week', event_time)::DATE AS week_start_date, region_id, product_id, count(*) AS total_orders,
             coalesce(sum(quantity), 0)::BIGINT AS total_units_sold, sum(sales_amount)::BIGINT AS total_revenue
      FROM sales WHERE product_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2, 3)
QUALIFY place <= 5
