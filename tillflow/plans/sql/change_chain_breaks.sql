SELECT c.event_id, c.employee_id, c.operation, c.event_time, p.event_id AS previous_event_id,
       CASE WHEN c.operation = 'I' AND p.operation IN ('I', 'U') THEN 'repeated_insert'
            WHEN c.operation = 'I' THEN NULL
            WHEN p.operation IS NULL THEN 'missing_insert'
            WHEN p.operation = 'D' THEN 'after_delete'
            WHEN c.before_image.employee_name IS DISTINCT FROM p.employee_name
              OR c.before_image.role IS DISTINCT FROM p.role
              OR c.before_image.department IS DISTINCT FROM p.department
              OR c.before_image.region_id IS DISTINCT FROM p.region_id
              OR c.before_image.joining_date IS DISTINCT FROM p.joining_date
              OR c.before_image.salary IS DISTINCT FROM p.salary THEN 'image_mismatch' END AS problem
FROM changes c LEFT JOIN changes p ON p.employee_id = c.employee_id AND p.change_no = c.change_no - 1
WHERE problem IS NOT NULL
