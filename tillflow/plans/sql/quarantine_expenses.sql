SELECT msg_partition, msg_offset, expense_id, employee_id, region_id,
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(expense_type, ' '), ' ')], ' ')
           AS expense_type,
       expense_amount, event_time,
       CASE WHEN expense_id IS NULL OR region_id IS NULL OR expense_amount <= 0 THEN 'rejected'
            WHEN expense_amount IS NULL THEN 'unknown_amount' END AS verdict
FROM expense_messages WHERE verdict IS NOT NULL
