SELECT surrogate_key, employee_id, employee_name, role, department, region_id, joining_date, salary,
       event_time AS valid_from, lead(event_time) OVER career AS valid_to,
       valid_from::DATE AS start_date, valid_to::DATE AS end_date, valid_to IS NULL AS is_curr,
       lead(operation) OVER career IS NOT DISTINCT FROM 'D' AS is_del
FROM (SELECT * FROM changes QUALIFY change_no = max(change_no) OVER (PARTITION BY employee_id, event_time, operation))
WINDOW career AS (PARTITION BY employee_id ORDER BY change_no)
QUALIFY operation != 'D'
