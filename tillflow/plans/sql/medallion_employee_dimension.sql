WITH passes AS (
    SELECT *, 1 + (msg_time >= '2025-12-29 14:00:00')::INTEGER + (msg_time >= '2026-01-05 14:00:00')::INTEGER AS pass,
           row_number() OVER (PARTITION BY employee_id ORDER BY event_time, msg_partition, msg_offset) AS change_no
    FROM change_messages WHERE employee_id IS NOT NULL AND event_time IS NOT NULL AND operation IN ('I', 'U', 'D')
),
applied AS (
    SELECT * FROM passes WHERE operation = 'I' AND pass = (SELECT min(pass) FROM passes WHERE operation = 'I')
    QUALIFY change_no = min(change_no) OVER (PARTITION BY employee_id)
    UNION ALL
    SELECT * FROM passes WHERE pass > (SELECT min(pass) FROM passes WHERE operation = 'I')
    QUALIFY change_no = max(change_no) OVER (PARTITION BY employee_id, pass)
)
SELECT sha256(concat_ws('||', v.employee_id, v.event_time, v.operation)) AS surrogate_key, v.employee_id,
       unnest(v.after_image), v.event_time::DATE AS start_date, ending.event_time::DATE AS end_date,
       ending.operation IS NULL AS is_curr, ending.operation IS NOT DISTINCT FROM 'D' AS is_del
FROM applied v
LEFT JOIN applied ending ON ending.employee_id = v.employee_id AND ending.pass > v.pass AND ending.operation != 'I'
WHERE v.operation != 'D'
QUALIFY row_number() OVER (PARTITION BY v.employee_id, v.pass ORDER BY ending.pass) = 1
