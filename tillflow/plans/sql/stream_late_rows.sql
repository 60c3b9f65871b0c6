WITH arrivals AS (
    SELECT *, 1 + (ingestion_time >= '2025-10-01 14:30:00')::INTEGER
                + (ingestion_time >= '2025-11-01 14:30:00')::INTEGER AS run_no
    FROM (SELECT 'hourly_sales' AS summary, sales_id AS id, event_time, ingestion_time, event_id,
                 employee_id IS NOT NULL AND region_id IS NOT NULL AND sales_amount > 0 AS is_valid
          FROM sale_rows
          UNION ALL
          SELECT 'hourly_expenses', expense_id, event_time, ingestion_time, event_id,
                 region_id IS NOT NULL AND expense_amount > 0
          FROM expense_rows)
    QUALIFY row_number() OVER (
        PARTITION BY summary, run_no, id ORDER BY event_time DESC NULLS LAST, ingestion_time DESC, event_id DESC) = 1
),
facts AS (
    SELECT summary, run_no, event_time, event_time AS judged_at FROM arrivals WHERE is_valid AND id IS NOT NULL
    UNION ALL
    SELECT 'hourly_profit', run_no, event_time, date_trunc('hour', event_time) + INTERVAL 1 HOUR
    FROM arrivals WHERE is_valid AND id IS NOT NULL
),
runs AS (
    SELECT *, (SELECT date_trunc('millisecond', max(event_time)) - INTERVAL 2 HOUR
               FROM facts WHERE facts.summary = r.summary AND facts.run_no < r.run_no) AS watermark
    FROM (SELECT unnest([1, 2, 3]) AS run_no, summary
          FROM (VALUES ('hourly_sales'), ('hourly_expenses'), ('hourly_profit')) AS names (summary)) AS r
)
SELECT run_no, summary, watermark, count(event_time) AS incoming_rows,
       count(*) FILTER (judged_at <= watermark) AS late_rows
FROM runs LEFT JOIN facts USING (run_no, summary)
GROUP BY run_no, summary, watermark
