SELECT event_time::DATE AS date, date_trunc('hour', event_time)::TIMESTAMP AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, region_id, city,
       count(*) AS total_expenses, sum(expense_amount)::BIGINT AS total_spend,
       avg(expense_amount) AS avg_expense_per_event
FROM expenses JOIN cities USING (region_id)
WHERE event_time IS NOT NULL
GROUP BY date, window_start, region_id, city
