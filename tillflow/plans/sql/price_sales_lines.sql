SELECT sales_id, employee_id, product_id, quantity, unit_price, unit_price * quantity AS sales_amount, staff.region_id
FROM sale_lines LEFT JOIN product_prices USING (product_id) LEFT JOIN staff USING (employee_id)
