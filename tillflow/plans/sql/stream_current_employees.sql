SELECT employee_id, unnest(after_image), event_time AS changed_at
FROM (SELECT * FROM change_messages
      WHERE employee_id IS NOT NULL AND event_time IS NOT NULL AND operation IN ('I', 'U', 'D')
      QUALIFY row_number() OVER (
          PARTITION BY employee_id ORDER BY event_time DESC, msg_partition DESC, msg_offset DESC) = 1)
WHERE operation != 'D'
