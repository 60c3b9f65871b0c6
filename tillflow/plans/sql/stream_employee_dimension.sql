WITH batched AS (
    SELECT *, (ingestion_time >= '2025-10-01')::INTEGER + (ingestion_time >= '2025-11-15')::INTEGER AS batch
    FROM changes
),
applied AS (
    SELECT * FROM batched WHERE operation = 'I' AND batch = (SELECT min(batch) FROM batched WHERE operation = 'I')
    QUALIFY change_no = min(change_no) OVER (PARTITION BY employee_id)
    UNION ALL
    SELECT * FROM batched WHERE batch > (SELECT min(batch) FROM batched WHERE operation = 'I')
    QUALIFY change_no = max(change_no) OVER (PARTITION BY employee_id, batch)
)
SELECT v.surrogate_key, v.employee_id, v.employee_name, v.role, v.department, v.region_id, v.joining_date, v.salary,
       v.event_time::DATE AS start_date, ending.event_time::DATE AS end_date, ending.operation IS NULL AS is_curr,
       ending.operation IS NOT DISTINCT FROM 'D' AS is_del
FROM applied v
LEFT JOIN applied ending ON ending.employee_id = v.employee_id AND ending.batch > v.batch AND ending.operation != 'I'
WHERE v.operation != 'D'
QUALIFY row_number() OVER (PARTITION BY v.employee_id, v.batch ORDER BY ending.batch) = 1
