WITH facts AS (
    SELECT * FROM (
        SELECT *, (ingestion_time >= '2025-10-01 14:30:00')::INTEGER
                  + (ingestion_time >= '2025-11-01 14:30:00')::INTEGER AS batch
        FROM sale_rows
        QUALIFY row_number() OVER (
            PARTITION BY batch, sales_id ORDER BY event_time DESC NULLS LAST, ingestion_time DESC, event_id DESC) = 1)
    WHERE sales_id IS NOT NULL AND employee_id IS NOT NULL AND region_id IS NOT NULL AND sales_amount > 0
      AND event_time IS NOT NULL
),
counted AS (
    SELECT * FROM facts f
    WHERE event_time > coalesce((SELECT date_trunc('millisecond', max(event_time)) - INTERVAL 2 HOUR
                                 FROM facts earlier WHERE earlier.batch < f.batch), '-infinity')
    QUALIFY batch = min(batch) OVER (PARTITION BY sales_id)
)
SELECT date_trunc('hour', event_time) AS window_start, region_id, count(*) AS total_orders,
       sum(sales_amount)::BIGINT AS total_revenue
FROM counted
WHERE window_start + INTERVAL 3 HOUR <= (SELECT max(event_time) FROM facts)
GROUP BY 1, 2
