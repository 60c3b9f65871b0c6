WITH facts AS (
    SELECT msg_time, region_id, event_time, sales_amount, 0 AS expense_amount
    FROM (SELECT * FROM sale_messages
          QUALIFY row_number() OVER (
              PARTITION BY sales_id
              ORDER BY event_time DESC NULLS LAST, msg_partition DESC, msg_offset DESC) = 1)
    WHERE sales_id IS NOT NULL AND employee_id IS NOT NULL AND region_id IS NOT NULL AND sales_amount > 0
    UNION ALL
    SELECT msg_time, region_id, event_time, 0, expense_amount
    FROM (SELECT * FROM expense_messages
          QUALIFY row_number() OVER (
              PARTITION BY expense_id
              ORDER BY event_time DESC NULLS LAST, msg_partition DESC, msg_offset DESC) = 1)
    WHERE expense_id IS NOT NULL AND region_id IS NOT NULL AND expense_amount > 0
),
announced AS (
    SELECT region_id, city FROM region_messages
    QUALIFY row_number() OVER (
        PARTITION BY region_id ORDER BY event_time DESC NULLS LAST, msg_partition DESC, msg_offset DESC) = 1
)
SELECT event_time::DATE AS date, date_trunc('day', event_time)::TIMESTAMP AS window_start,
       window_start + INTERVAL 1 DAY AS window_end, region_id, city,
       sum(sales_amount)::BIGINT AS total_revenue, sum(expense_amount)::BIGINT AS total_expenses,
       total_revenue - total_expenses AS profit,
       CASE WHEN total_revenue = 0 THEN 0
            ELSE sign(profit) * ((20000 * abs(profit)::HUGEINT + total_revenue) // (2 * total_revenue))
       END / 100 AS profit_margin
FROM facts JOIN announced USING (region_id)
WHERE window_end <= (SELECT max(event_time) FROM facts) - INTERVAL 12 HOUR
GROUP BY date, window_start, region_id, city
