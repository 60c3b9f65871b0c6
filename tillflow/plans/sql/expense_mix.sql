WITH spend AS (
    SELECT date_trunc('month', event_time)::DATE AS month_start, region_id,
           coalesce(nullif(expense_type, ''), 'Unlabelled') AS expense_type,
           count(*) AS expense_count, sum(expense_amount)::BIGINT AS total_spend
    FROM expenses WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
),
takings AS (
    SELECT date_trunc('month', event_time)::DATE AS month_start, region_id, sum(sales_amount) AS revenue
    FROM sales GROUP BY 1, 2
)
SELECT spend.*, total_spend / sum(total_spend) OVER (PARTITION BY month_start, region_id) AS spend_share,
       total_spend / revenue AS revenue_share
FROM spend LEFT JOIN takings USING (month_start, region_id)
