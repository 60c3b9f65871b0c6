WITH steps AS (
    SELECT event_time, region_id, operation != 'D' AS is_active, lag(region_id) OVER career AS old_region_id,
           lag(operation != 'D', 1, false) OVER career AS was_active
    FROM changes WINDOW career AS (PARTITION BY employee_id ORDER BY change_no)
),
transfers AS (
    SELECT * FROM steps WHERE is_active AND was_active AND region_id IS DISTINCT FROM old_region_id
)
SELECT date_trunc('month', event_time)::DATE AS month_start, region_id,
       count(*) FILTER (kind = 'hire') AS hires, count(*) FILTER (kind = 'exit') AS exits,
       count(*) FILTER (kind = 'in') AS transfers_in, count(*) FILTER (kind = 'out') AS transfers_out,
       hires + transfers_in - exits - transfers_out AS net_change
FROM (SELECT event_time, region_id, 'hire' AS kind FROM steps WHERE is_active AND NOT was_active
      UNION ALL SELECT event_time, old_region_id, 'exit' FROM steps WHERE was_active AND NOT is_active
      UNION ALL SELECT event_time, region_id, 'in' FROM transfers
      UNION ALL SELECT event_time, old_region_id, 'out' FROM transfers)
GROUP BY 1, 2
