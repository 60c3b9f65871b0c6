SELECT * FROM sale_rows
WHERE sales_id IS NOT NULL AND employee_id IS NOT NULL AND region_id IS NOT NULL AND sales_amount > 0
QUALIFY row_number() OVER (PARTITION BY sales_id ORDER BY ingestion_time, event_id) = 1
