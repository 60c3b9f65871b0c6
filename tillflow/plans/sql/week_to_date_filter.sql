SELECT kind, fact_id, region_id, event_time, sales_amount, expense_amount, employee_id, event_time::DATE AS event_date
FROM ledger WHERE event_date BETWEEN '2025-12-15' AND '2025-12-18'
