SELECT topic, coalesce(max(last_id), 0) AS last_id
FROM (VALUES ('sales'), ('expenses'), ('employees')) AS counted(topic) LEFT JOIN state_store USING (topic)
GROUP BY topic
