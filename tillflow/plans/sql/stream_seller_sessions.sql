WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY employee_id ORDER BY event_time) + INTERVAL 30 MINUTE
               AS after_pause
    FROM sales WHERE event_time IS NOT NULL
)
SELECT employee_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS total_orders,
       sum(sales_amount)::BIGINT AS total_revenue
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY employee_id ORDER BY event_time) AS pauses FROM marked)
GROUP BY employee_id, pauses
HAVING last_time + INTERVAL 150 MINUTE <= (SELECT date_trunc('millisecond', max(event_time)) FROM sales)
