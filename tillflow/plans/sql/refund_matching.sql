SELECT r.sales_id AS refund_id, -r.sales_amount AS refund_amount, r.event_time AS refund_time, s.sales_id,
       s.event_time AS sale_time
FROM sale_lines r
LEFT JOIN sales s ON s.employee_id = r.employee_id AND s.product_id = r.product_id AND s.sales_amount = -r.sales_amount
                 AND s.event_time BETWEEN r.event_time - INTERVAL 30 DAY AND r.event_time
WHERE r.sales_amount < 0
QUALIFY row_number() OVER (PARTITION BY r.sales_id ORDER BY s.event_time DESC, s.sales_id DESC) = 1
