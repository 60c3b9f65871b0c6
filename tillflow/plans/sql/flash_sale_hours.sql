WITH hours AS (
    SELECT date_trunc('hour', event_time) AS window_start, count(*) AS total_orders
    FROM sales WHERE event_time IS NOT NULL GROUP BY 1
)
SELECT h.window_start, h.total_orders, median(coalesce(earlier.total_orders, 0))::BIGINT AS baseline,
       h.total_orders / nullif(baseline, 0) AS lift
FROM (SELECT *, unnest(generate_series(1, 7)) AS days_back FROM hours) h
LEFT JOIN hours earlier ON earlier.window_start = h.window_start - to_days(days_back)
WHERE h.window_start::DATE >= (SELECT min(window_start)::DATE + 7 FROM hours)
GROUP BY 1, 2
HAVING h.total_orders >= 5 AND h.total_orders >= 2.5 * baseline
