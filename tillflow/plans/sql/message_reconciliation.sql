WITH judged AS (
    SELECT *, CASE WHEN id IS NULL THEN 'no_id'
                   WHEN row_number() OVER (
                       PARTITION BY entity, id ORDER BY event_time DESC NULLS LAST, msg_partition DESC, msg_offset DESC
                   ) > 1 THEN 'superseded'
                   WHEN has_ids AND amount > 0 THEN 'accepted' ELSE 'rejected' END AS outcome
    FROM (SELECT 'sales' AS entity, sales_id AS id, region_id IS NOT NULL AND employee_id IS NOT NULL AS has_ids,
                 sales_amount AS amount, event_time, msg_partition, msg_offset, msg_time
          FROM sale_messages
          UNION ALL
          SELECT 'expenses', expense_id, region_id IS NOT NULL,
                 expense_amount, event_time, msg_partition, msg_offset, msg_time
          FROM expense_messages)
)
SELECT entity, msg_time::DATE AS msg_date, outcome, count(*) AS messages,
       coalesce(sum(amount), 0)::BIGINT AS total_amount
FROM judged GROUP BY 1, 2, 3
