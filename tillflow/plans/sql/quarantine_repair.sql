SELECT * FROM (
    SELECT sales_id, s.employee_id, coalesce(s.region_id, c.region_id) AS region_id, s.product_id, quantity,
           coalesce(s.sales_amount, unit_price * quantity) AS sales_amount, s.event_time,
           CASE WHEN s.region_id IS NULL AND s.sales_amount IS NULL THEN 'both'
                WHEN s.region_id IS NULL THEN 'region' ELSE 'amount' END AS repaired
    FROM sale_lines s
    LEFT JOIN product_prices p ON p.product_id = s.product_id
    LEFT JOIN spells c ON c.employee_id = s.employee_id AND c.operation != 'D'
                      AND c.event_time <= s.event_time AND s.event_time < c.next_time
    WHERE s.employee_id IS NOT NULL AND (s.region_id IS NULL OR s.sales_amount IS NULL)
)
WHERE region_id IS NOT NULL AND sales_amount > 0
