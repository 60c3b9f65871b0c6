WITH runs AS (
    SELECT *, make_timestamp(run_start::BIGINT * 1000) AS started,
           row_number() OVER (ORDER BY run_start::BIGINT, run_id) - 1 AS batch_id
    FROM job_runs WHERE regexp_full_match(run_start, '[0-9]+')
),
kept AS (
    SELECT * FROM (SELECT *, (SELECT min(batch_id) FROM runs WHERE started >= msg_time) AS batch_id FROM sale_messages)
    QUALIFY row_number() OVER (
        PARTITION BY batch_id, sales_id ORDER BY event_time DESC NULLS LAST, msg_partition DESC, msg_offset DESC) = 1
)
SELECT job_id, task_name, run_id, batch_id, date_trunc('second', started) AS job_start_ts, started::DATE AS run_date,
       'brz_to_slv_sales' AS stage, 'prod.brz.sales_raw' AS source_table, 'prod.slv.sales' AS target_table,
       count(msg_offset) AS incoming_records,
       count(msg_offset) - count(sales_id) AS null_sales_id,
       count(msg_offset) - count(employee_id) AS null_employee_id,
       count(msg_offset) - count(region_id) AS null_region_id,
       count(*) FILTER (sales_amount < 0) AS negative_sales_amount,
       count(*) FILTER (sales_id IS NOT NULL AND employee_id IS NOT NULL AND region_id IS NOT NULL AND sales_amount > 0)
           AS output_records,
       'success' AS status
FROM runs LEFT JOIN kept USING (batch_id)
GROUP BY job_id, task_name, run_id, batch_id, started
