SELECT sales_id, employee_id, region_id, product_id, quantity, sales_amount, event_time FROM sales
