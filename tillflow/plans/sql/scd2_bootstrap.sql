SELECT surrogate_key, employee_id, employee_name, role, department, region_id, joining_date, salary,
       event_time::DATE AS start_date, NULL::DATE AS end_date, true AS is_curr, false AS is_del
FROM first_hires
