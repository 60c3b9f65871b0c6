WITH days AS (
    SELECT region_id, event_time::DATE AS event_date, sum(sales_amount - expense_amount) AS gain
    FROM ledger WHERE event_time IS NOT NULL GROUP BY 1, 2
),
grid AS (
    SELECT region_id,
           unnest((SELECT generate_series(min(event_date), max(event_date), INTERVAL 1 DAY) FROM days))::DATE
               AS event_date
    FROM (SELECT DISTINCT region_id FROM days)
)
SELECT region_id, event_date, coalesce(gain, 0)::BIGINT AS profit,
       sum(coalesce(gain, 0)) OVER (PARTITION BY region_id, date_trunc('week', event_date) ORDER BY event_date)::BIGINT
           AS week_to_date_profit,
       sum(coalesce(gain, 0)) OVER (PARTITION BY region_id ORDER BY event_date ROWS 27 PRECEDING)::BIGINT
           AS trailing_28_profit
FROM grid LEFT JOIN days USING (region_id, event_date)
