SELECT kind, dimension, missing_id, count(*) AS facts, sum(amount)::BIGINT AS total_amount,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM (SELECT kind, 'region' AS dimension, region_id AS missing_id, sales_amount + expense_amount AS amount, event_time
      FROM ledger ANTI JOIN region_events USING (region_id)
      UNION ALL
      SELECT kind, 'employee', employee_id, sales_amount + expense_amount, event_time
      FROM ledger ANTI JOIN employee_changes USING (employee_id)
      UNION ALL
      SELECT 'sale', 'product', product_id, sales_amount, event_time
      FROM sales ANTI JOIN product_prices USING (product_id))
WHERE missing_id IS NOT NULL
GROUP BY 1, 2, 3
