SELECT run_no, sales_id, employee_id, region_id, product_id, quantity, sales_amount, event_time
FROM (SELECT *, CASE WHEN msg_time < '2025-12-29' THEN 1 WHEN msg_time < '2026-01-05' THEN 2 ELSE 3 END AS run_no
      FROM sale_messages
      QUALIFY row_number() OVER (
          PARTITION BY run_no, sales_id ORDER BY event_time DESC NULLS LAST, msg_partition DESC, msg_offset DESC) = 1)
WHERE sales_id IS NOT NULL AND employee_id IS NOT NULL AND region_id IS NOT NULL AND sales_amount > 0
