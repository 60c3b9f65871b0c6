SELECT 'sales' AS topic, coalesce(max(sales_id), 0) AS last_id FROM sale_events
UNION ALL SELECT 'expenses', coalesce(max(expense_id), 0) FROM expense_events
UNION ALL SELECT 'employees', coalesce(max(employee_id), 0) FROM employee_changes
