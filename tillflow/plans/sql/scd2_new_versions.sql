SELECT sha256(concat_ws('||', employee_id, event_time, operation)) AS surrogate_key, employee_id, unnest(after_image),
       event_time::DATE AS start_date, NULL::DATE AS end_date, true AS is_curr, false AS is_del
FROM last_change_messages WHERE operation != 'D'
