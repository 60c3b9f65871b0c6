SELECT * FROM raw_messages
