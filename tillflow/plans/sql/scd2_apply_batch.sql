SELECT d.* REPLACE (coalesce(m.event_time::DATE, end_date) AS end_date, is_curr AND m.operation IS NULL AS is_curr,
                    coalesce(m.operation = 'D', is_del) AS is_del)
FROM archived_dimension d
LEFT JOIN last_change_messages m ON m.employee_id = d.employee_id AND m.operation != 'I' AND d.is_curr
UNION ALL
SELECT sha256(concat_ws('||', employee_id, event_time, operation)), employee_id, unnest(after_image),
       event_time::DATE, NULL, true, false
FROM last_change_messages WHERE operation != 'D'
