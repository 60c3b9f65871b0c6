WITH judged AS (
    SELECT sales_amount, event_time,
           max(event_time) OVER (ORDER BY date_trunc('hour', ingestion_time)
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING) AS newest_before
    FROM sales WHERE event_time IS NOT NULL
)
SELECT delay_minutes, count(sales_amount) AS late_orders, coalesce(sum(sales_amount), 0)::BIGINT AS late_revenue,
       late_orders / greatest((SELECT count(*) FROM judged), 1) AS late_share
FROM (VALUES (30), (60), (120), (720), (1440), (10080)) AS delays(delay_minutes)
LEFT JOIN judged ON epoch_us(newest_before) - epoch_us(event_time) >= delay_minutes * 60000000::BIGINT
GROUP BY delay_minutes
