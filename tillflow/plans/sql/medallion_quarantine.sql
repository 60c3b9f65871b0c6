WITH kept_sales AS (
    SELECT *, 1 + (msg_time >= '2025-12-29 14:00:00')::INTEGER + (msg_time >= '2026-01-05 14:00:00')::INTEGER AS pass
    FROM sale_messages
    QUALIFY row_number() OVER (
        PARTITION BY pass, sales_id ORDER BY event_time DESC NULLS LAST, msg_partition DESC, msg_offset DESC) = 1
),
kept_expenses AS (
    SELECT *, 1 + (msg_time >= '2025-12-29 14:00:00')::INTEGER + (msg_time >= '2026-01-05 14:00:00')::INTEGER AS pass
    FROM expense_messages
    QUALIFY row_number() OVER (
        PARTITION BY pass, expense_id ORDER BY event_time DESC NULLS LAST, msg_partition DESC, msg_offset DESC) = 1
)
SELECT 'sales' AS entity, pass AS run_no, sales_id AS record_id, employee_id, region_id, product_id, quantity,
       NULL::VARCHAR AS expense_type, sales_amount AS amount, event_time
FROM kept_sales WHERE sales_id IS NULL OR employee_id IS NULL OR region_id IS NULL OR coalesce(sales_amount, 0) <= 0
UNION ALL
SELECT 'expenses', pass, expense_id, employee_id, region_id, NULL, NULL,
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(expense_type, ' '), ' ')], ' '),
       expense_amount, event_time
FROM kept_expenses WHERE expense_id IS NULL OR region_id IS NULL OR expense_amount <= 0
