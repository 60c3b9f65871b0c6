SELECT DISTINCT employee_id FROM changes WHERE operation IN ('I', 'U')
