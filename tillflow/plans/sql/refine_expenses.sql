SELECT expense_id, employee_id, region_id,
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(expense_type, ' '), ' ')], ' ')
           AS expense_type,
       expense_amount, event_time, event_time::DATE AS event_date, dayname(event_date) AS day,
       (week(event_date) - week(date_trunc('month', event_date)::DATE - 2) + 1)::INTEGER AS week_of_month
FROM (SELECT * FROM expense_messages
      QUALIFY row_number() OVER (
          PARTITION BY expense_id ORDER BY event_time DESC NULLS LAST, msg_partition DESC, msg_offset DESC) = 1)
WHERE expense_id IS NOT NULL AND region_id IS NOT NULL AND expense_amount > 0
