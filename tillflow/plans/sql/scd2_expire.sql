SELECT d.* REPLACE (m.event_time::DATE AS end_date, false AS is_curr, false AS is_del)
FROM archived_dimension d JOIN last_change_messages m ON m.employee_id = d.employee_id
WHERE d.is_curr AND m.operation = 'U'
