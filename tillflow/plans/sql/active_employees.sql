SELECT employee_id, employee_name, role, department, region_id, joining_date, salary,
       coalesce(lower(department) = 'sales', false) AS is_seller
FROM staff
