SELECT entity, date_trunc('hour', msg_time) AS window_start, count(*) AS messages,
       count(*) FILTER (is_valid IS NOT true) AS invalid_messages, invalid_messages / messages AS invalid_share,
       20 * invalid_messages > messages AS is_alert
FROM (SELECT 'sales' AS entity, msg_time,
             sales_id IS NOT NULL AND employee_id IS NOT NULL AND region_id IS NOT NULL AND sales_amount > 0 AS is_valid
      FROM sale_messages
      UNION ALL
      SELECT 'expenses', msg_time, expense_id IS NOT NULL AND region_id IS NOT NULL AND expense_amount > 0
      FROM expense_messages)
GROUP BY 1, 2
