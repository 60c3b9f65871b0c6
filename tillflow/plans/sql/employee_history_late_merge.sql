WITH together AS (
    SELECT * FROM (SELECT * FROM change_rows UNION ALL BY NAME SELECT * FROM change_messages)
    WHERE employee_id IS NOT NULL AND event_time IS NOT NULL AND operation IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, event_time, operation
        ORDER BY ingestion_time DESC NULLS LAST, event_id DESC NULLS LAST,
                 after_image.employee_name DESC NULLS LAST, after_image.role DESC NULLS LAST,
                 after_image.department DESC NULLS LAST, after_image.region_id DESC NULLS LAST,
                 after_image.joining_date DESC NULLS LAST, after_image.salary DESC NULLS LAST) = 1
)
SELECT employee_id, operation, unnest(after_image), event_time AS valid_from, lead(event_time) OVER career AS valid_to,
       valid_to IS NULL AS is_curr, lead(operation) OVER career IS NOT DISTINCT FROM 'D' AS is_del
FROM together
WINDOW career AS (
    PARTITION BY employee_id ORDER BY event_time, ingestion_time NULLS FIRST, event_id NULLS FIRST, operation)
QUALIFY operation != 'D'
