WITH highest AS (
    SELECT 'sales' AS topic, coalesce(max(sales_id), 0) AS last_id FROM sale_events
    UNION ALL SELECT 'expenses', coalesce(max(expense_id), 0) FROM expense_events
    UNION ALL SELECT 'employees', coalesce(max(employee_id), 0) FROM employee_changes
)
SELECT topic, coalesce(highest.last_id, state_store.last_id) AS last_id,
       CASE WHEN highest.last_id IS NULL THEN make_timestamp(epoch_us(updated_at)) ELSE TIMESTAMP '2025-12-22' END
           AS updated_at
FROM state_store FULL JOIN highest USING (topic)
