SELECT expense_id, employee_id, region_id, expense_type, expense_amount, event_time FROM expenses
