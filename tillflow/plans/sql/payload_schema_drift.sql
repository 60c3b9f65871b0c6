WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY entity) AS messages FROM payloads WHERE body IS NOT NULL
)
SELECT entity, field_name,
       field_name IN ('event_id', 'event_time', 'ingestion_time') OR list_contains(CASE entity
           WHEN 'sales' THEN ['sales_id', 'employee_id', 'region_id', 'product_id', 'quantity', 'sales_amount']
           WHEN 'expenses' THEN ['expense_id', 'employee_id', 'region_id', 'expense_type', 'expense_amount']
           WHEN 'employees' THEN ['employee_id', 'before', 'after', 'operation']
           ELSE ['region_id', 'region_name', 'operation'] END, field_name) AS is_declared,
       count(*) AS present, count(*) FILTER (json_type(body, '/' || field_name) = 'NULL') AS null_values,
       max(messages) - count(*) AS absent, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM (SELECT *, unnest(list_distinct(json_keys(body))) AS field_name FROM objects)
GROUP BY entity, field_name
