SELECT row_number() OVER (ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC)::INTEGER AS place,
       * EXCLUDE (entity)
FROM raw_messages WHERE entity = 'sales'
QUALIFY place <= 10
