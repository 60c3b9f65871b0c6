SELECT date_trunc('month', f.event_time)::DATE AS month_start,
       coalesce(array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(c.department, ' '), ' ')], ' '),
                'Unassigned') AS department,
       sum(sales_amount)::BIGINT AS total_revenue, sum(expense_amount)::BIGINT AS total_expenses,
       total_revenue - total_expenses AS profit,
       CASE WHEN total_revenue = 0 THEN 0
            ELSE sign(profit) * ((20000 * abs(profit)::HUGEINT + total_revenue) // (2 * total_revenue))
       END / 100 AS profit_margin
FROM ledger f
LEFT JOIN spells c ON c.employee_id = f.employee_id AND c.operation != 'D'
                  AND c.event_time <= f.event_time AND f.event_time < c.next_time
WHERE f.event_time IS NOT NULL
GROUP BY 1, 2
