SELECT * FROM sale_messages
