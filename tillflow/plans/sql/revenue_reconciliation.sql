WITH appended AS (
    SELECT *, row_number() OVER (PARTITION BY sales_id ORDER BY ingestion_time) > 1 AS is_repeat
    FROM (SELECT * FROM sale_rows
          QUALIFY row_number() OVER (PARTITION BY sales_id, date_trunc('hour', ingestion_time)
                                     ORDER BY event_time DESC NULLS LAST, ingestion_time DESC, event_id DESC) = 1)
    WHERE sales_id IS NOT NULL AND employee_id IS NOT NULL AND region_id IS NOT NULL AND sales_amount > 0
)
SELECT event_time::DATE AS event_date, region_id, count(*) AS appended_orders,
       sum(sales_amount)::BIGINT AS appended_revenue, count(*) FILTER (is_repeat) AS repeat_orders,
       coalesce(sum(sales_amount) FILTER (is_repeat), 0)::BIGINT AS repeat_revenue,
       appended_revenue - repeat_revenue AS deduplicated_revenue
FROM appended WHERE event_time IS NOT NULL GROUP BY 1, 2
