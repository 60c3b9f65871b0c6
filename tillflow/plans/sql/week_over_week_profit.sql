SELECT region_id, DATE '2025-12-15' AS week_start_date, DATE '2025-12-08' AS last_week_start_date,
       coalesce(sum(sales_amount) FILTER (event_time >= '2025-12-15'), 0)::BIGINT AS revenue,
       coalesce(sum(sales_amount) FILTER (event_time < '2025-12-15'), 0)::BIGINT AS last_revenue,
       coalesce(sum(sales_amount - expense_amount) FILTER (event_time >= '2025-12-15'), 0)::BIGINT AS profit,
       coalesce(sum(sales_amount - expense_amount) FILTER (event_time < '2025-12-15'), 0)::BIGINT AS last_profit,
       profit - last_profit AS profit_change, (revenue - last_revenue) / nullif(last_revenue, 0) AS revenue_growth
FROM ledger
WHERE event_time::DATE BETWEEN '2025-12-15' AND '2025-12-18' OR event_time::DATE BETWEEN '2025-12-08' AND '2025-12-11'
GROUP BY region_id
