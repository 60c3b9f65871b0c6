WITH kept_sales AS (
    SELECT *, 1 + (msg_time >= '2025-12-29 14:00:00')::INTEGER + (msg_time >= '2026-01-05 14:00:00')::INTEGER AS pass
    FROM sale_messages
    QUALIFY row_number() OVER (
        PARTITION BY pass, sales_id ORDER BY event_time DESC NULLS LAST, msg_partition DESC, msg_offset DESC) = 1
),
kept_expenses AS (
    SELECT *, 1 + (msg_time >= '2025-12-29 14:00:00')::INTEGER + (msg_time >= '2026-01-05 14:00:00')::INTEGER AS pass
    FROM expense_messages
    QUALIFY row_number() OVER (
        PARTITION BY pass, expense_id ORDER BY event_time DESC NULLS LAST, msg_partition DESC, msg_offset DESC) = 1
),
facts AS (
    SELECT pass, region_id, event_time::DATE AS day, sales_amount, 0 AS expense_amount FROM kept_sales
    WHERE sales_id IS NOT NULL AND employee_id IS NOT NULL AND sales_amount > 0
    UNION ALL
    SELECT pass, region_id, event_time::DATE, 0, expense_amount FROM kept_expenses
    WHERE expense_id IS NOT NULL AND expense_amount > 0
),
announced AS (
    SELECT region_id, city FROM region_messages
    QUALIFY row_number() OVER (
        PARTITION BY region_id ORDER BY event_time DESC NULLS LAST, msg_partition DESC, msg_offset DESC) = 1
),
runs (pass, run_date, week_start_date) AS (
    VALUES (1, DATE '2025-12-29', DATE '2025-12-29'), (2, DATE '2026-01-05', DATE '2026-01-05'),
           (3, DATE '2026-01-11', DATE '2026-01-05')
)
SELECT run_date, week_start_date, region_id, city,
       sum(sales_amount)::BIGINT AS total_revenue, sum(expense_amount)::BIGINT AS total_expenses,
       total_revenue - total_expenses AS profit,
       CASE WHEN total_revenue = 0 THEN 0
            ELSE sign(profit) * ((20000 * abs(profit)::HUGEINT + total_revenue) // (2 * total_revenue))
       END / 100 AS profit_margin
FROM facts JOIN announced USING (region_id)
JOIN runs ON facts.pass <= runs.pass AND day BETWEEN week_start_date AND run_date
GROUP BY run_date, week_start_date, region_id, city
