WITH periods AS (
    SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain,
           unnest([event_time, date_trunc('week', event_time), date_trunc('month', event_time), NULL])::DATE
               AS period_start
    FROM ledger WHERE event_time IS NOT NULL
)
SELECT grain, period_start, region_id,
       sum(sales_amount)::BIGINT AS total_revenue, sum(expense_amount)::BIGINT AS total_expenses,
       total_revenue - total_expenses AS profit,
       CASE WHEN total_revenue = 0 THEN 0
            ELSE sign(profit) * ((20000 * abs(profit)::HUGEINT + total_revenue) // (2 * total_revenue))
       END / 100 AS profit_margin
FROM periods
GROUP BY grain, period_start, ROLLUP (region_id)
