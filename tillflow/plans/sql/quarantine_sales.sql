SELECT msg_partition, msg_offset, sales_id, employee_id, region_id, product_id, quantity, sales_amount, event_time,
       concat_ws(',',
                 CASE WHEN sales_id IS NULL THEN 'null_sales_id' END,
                 CASE WHEN employee_id IS NULL THEN 'null_employee_id' END,
                 CASE WHEN region_id IS NULL THEN 'null_region_id' END,
                 CASE WHEN sales_amount IS NULL THEN 'null_amount' END,
                 CASE WHEN sales_amount <= 0 THEN 'non_positive_amount' END) AS reasons
FROM sale_messages WHERE reasons != ''
