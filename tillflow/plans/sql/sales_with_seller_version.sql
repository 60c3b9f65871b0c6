SELECT sales_id, s.employee_id, s.region_id, sales_amount, s.event_time,
       CASE WHEN c.operation IS NULL THEN 'unknown' WHEN c.operation = 'D' THEN 'left' ELSE 'active' END
           AS seller_status,
       CASE WHEN seller_status = 'active' THEN c.event_time END AS version_from,
       CASE WHEN seller_status = 'active' THEN c.role END AS role,
       CASE WHEN seller_status = 'active' THEN c.department END AS department,
       CASE WHEN seller_status = 'active' THEN c.region_id END AS home_region_id
FROM sales s
LEFT JOIN spells c ON c.employee_id = s.employee_id AND c.event_time <= s.event_time AND s.event_time < c.next_time
