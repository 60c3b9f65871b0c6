SELECT count(*) AS incoming_records,
       count(*) - count(sales_id) AS null_sales_id,
       count(*) - count(employee_id) AS null_employee_id,
       count(*) - count(region_id) AS null_region_id,
       count(*) FILTER (sales_amount < 0) AS negative_sales_amount,
       count(*) FILTER (sales_id IS NOT NULL AND employee_id IS NOT NULL AND region_id IS NOT NULL AND sales_amount > 0)
           AS output_records
FROM sale_events
