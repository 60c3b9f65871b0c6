SELECT *, field_name IN ('employee_name', 'department', 'joining_date') AS is_immutable
FROM (SELECT event_id, employee_id, event_time,
             unnest(['employee_name', 'role', 'department', 'region_id', 'joining_date', 'salary']) AS field_name,
             unnest([b.employee_name, b.role, b.department, b.region_id::TEXT, b.joining_date::TEXT, b.salary::TEXT])
                 AS old_value,
             unnest([a.employee_name, a.role, a.department, a.region_id::TEXT, a.joining_date::TEXT, a.salary::TEXT])
                 AS new_value
      FROM (SELECT *, before_image AS b, after_image AS a FROM change_rows)
      WHERE operation = 'U' AND employee_id IS NOT NULL)
WHERE old_value IS DISTINCT FROM new_value
