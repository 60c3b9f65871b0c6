SELECT sales_id, employee_id, region_id, product_id, quantity, sales_amount, event_time,
       event_time::DATE AS event_date, dayname(event_date) AS day,
       (week(event_date) - week(date_trunc('month', event_date)::DATE - 2) + 1)::INTEGER AS week_of_month
FROM (SELECT * FROM sale_messages
      QUALIFY row_number() OVER (
          PARTITION BY sales_id ORDER BY event_time DESC NULLS LAST, msg_partition DESC, msg_offset DESC) = 1)
WHERE sales_id IS NOT NULL AND employee_id IS NOT NULL AND region_id IS NOT NULL AND sales_amount > 0
