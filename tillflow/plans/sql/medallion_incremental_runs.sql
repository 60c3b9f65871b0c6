WITH facts AS (
    SELECT msg_time, region_id, event_time, sales_amount, 0 AS expense_amount
    FROM (SELECT * FROM sale_messages
          QUALIFY row_number() OVER (
              PARTITION BY sales_id, msg_time < '2025-12-29 14:00:00', msg_time < '2026-01-05 14:00:00'
              ORDER BY event_time DESC NULLS LAST, msg_partition DESC, msg_offset DESC) = 1)
    WHERE sales_id IS NOT NULL AND employee_id IS NOT NULL AND region_id IS NOT NULL AND sales_amount > 0
    UNION ALL
    SELECT msg_time, region_id, event_time, 0, expense_amount
    FROM (SELECT * FROM expense_messages
          QUALIFY row_number() OVER (
              PARTITION BY expense_id, msg_time < '2025-12-29 14:00:00', msg_time < '2026-01-05 14:00:00'
              ORDER BY event_time DESC NULLS LAST, msg_partition DESC, msg_offset DESC) = 1)
    WHERE expense_id IS NOT NULL AND region_id IS NOT NULL AND expense_amount > 0
),
announced AS (
    SELECT region_id, city FROM region_messages
    QUALIFY row_number() OVER (
        PARTITION BY region_id ORDER BY event_time DESC NULLS LAST, msg_partition DESC, msg_offset DESC) = 1
),
passes AS (
    SELECT *, (msg_time >= '2025-12-29 14:00:00')::INTEGER + (msg_time >= '2026-01-05 14:00:00')::INTEGER AS pass_no,
           date_trunc('hour', event_time) AS window_start
    FROM facts
)
SELECT window_start, region_id, city,
       sum(sales_amount)::BIGINT AS total_revenue, sum(expense_amount)::BIGINT AS total_expenses,
       total_revenue - total_expenses AS profit
FROM passes p JOIN announced USING (region_id)
WHERE window_start + INTERVAL 3 HOUR <= (SELECT max(event_time) FROM facts)
  AND window_start + INTERVAL 3 HOUR
      > coalesce((SELECT max(event_time) FROM passes earlier WHERE earlier.pass_no < p.pass_no), '-infinity')
GROUP BY 1, 2, 3
