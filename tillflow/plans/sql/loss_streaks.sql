WITH losses AS (
    SELECT region_id, event_time::DATE AS event_date, sum(expense_amount - sales_amount)::BIGINT AS loss
    FROM ledger WHERE event_time IS NOT NULL GROUP BY 1, 2 HAVING loss > 0
),
marked AS (
    SELECT *, lag(event_date) OVER (PARTITION BY region_id ORDER BY event_date) IS DISTINCT FROM event_date - 1 AS opens
    FROM losses
)
SELECT region_id, min(event_date) AS first_date, max(event_date) AS last_date, count(*)::INTEGER AS loss_days,
       sum(loss)::BIGINT AS total_loss, max(loss) AS worst_day_loss
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY region_id ORDER BY event_date) AS streak FROM marked)
GROUP BY region_id, streak HAVING count(*) >= 2
