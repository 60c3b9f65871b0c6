WITH latest AS (
    SELECT sales_id, employee_id, region_id, product_id, quantity, sales_amount, event_time
    FROM sale_messages WHERE sales_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sales_id ORDER BY event_time DESC NULLS LAST, msg_partition DESC, msg_offset DESC) = 1
),
applied AS (
    SELECT m.*, CASE WHEN s.sales_id IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action
    FROM latest m LEFT JOIN sales s ON s.sales_id = m.sales_id
    WHERE coalesce(m.event_time, '-infinity') >= coalesce(s.event_time, '-infinity')
)
SELECT * FROM applied WHERE employee_id IS NOT NULL AND region_id IS NOT NULL AND sales_amount > 0
UNION ALL
SELECT sales_id, employee_id, region_id, product_id, quantity, sales_amount, event_time, 'kept'
FROM sales ANTI JOIN applied USING (sales_id)
