SELECT * EXCLUDE (entity) FROM raw_messages WHERE entity = 'sales'
