SELECT dimension, hot_id, count(*) AS estimated_rows
FROM (SELECT 'employee' AS dimension, employee_id AS hot_id FROM sale_events
      UNION ALL SELECT 'product', product_id FROM sale_events)
WHERE hot_id IS NOT NULL
GROUP BY dimension, hot_id
QUALIFY 100 * count(*) >= sum(count(*)) OVER (PARTITION BY dimension)
