SELECT kind, fact_id, region_id, event_time, sales_amount, expense_amount, employee_id FROM ledger
