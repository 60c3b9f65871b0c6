SELECT * EXCLUDE (sellers),
       CASE WHEN 5 * place <= sellers THEN 'top' WHEN 5 * (sellers - place + 1) <= sellers THEN 'bottom'
            ELSE 'middle' END AS tier
FROM (SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY total_revenue DESC, employee_id) AS place,
             count(*) OVER (PARTITION BY month_start) AS sellers
      FROM (SELECT date_trunc('month', event_time)::DATE AS month_start, employee_id, count(*) AS total_orders,
                   sum(sales_amount)::BIGINT AS total_revenue
            FROM sales WHERE event_time IS NOT NULL GROUP BY 1, 2))
