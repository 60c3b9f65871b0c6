SELECT employee_id, employee_name, role, department, region_id, joining_date, salary,
       operation, event_time, ingestion_time, event_id
FROM first_hires
