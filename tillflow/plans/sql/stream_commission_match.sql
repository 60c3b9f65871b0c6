SELECT expense_id, sales_id, e.employee_id, e.event_time AS expense_time, s.event_time AS sale_time, expense_amount,
       sales_amount
FROM expenses e
JOIN sales s ON s.employee_id = e.employee_id AND s.event_time BETWEEN e.event_time - INTERVAL 2 HOUR AND e.event_time
WHERE expense_type = 'Commission'
