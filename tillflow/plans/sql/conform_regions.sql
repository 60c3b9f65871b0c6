SELECT region_id, city FROM region_messages
