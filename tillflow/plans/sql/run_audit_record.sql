SELECT 0::BIGINT AS job_id, 'manual' AS task_name, 0::BIGINT AS run_id, TIMESTAMP '2026-01-11' AS job_start_ts,
       DATE '2026-01-11' AS run_date, 'brz_to_slv_sales' AS stage, 'prod.brz.sales_raw' AS source_table,
       'prod.slv.sales' AS target_table,
       count(*) AS incoming_records,
       count(*) - count(sales_id) AS null_sales_id,
       count(*) - count(employee_id) AS null_employee_id,
       count(*) - count(region_id) AS null_region_id,
       count(*) FILTER (sales_amount < 0) AS negative_sales_amount,
       count(*) FILTER (sales_id IS NOT NULL AND employee_id IS NOT NULL AND region_id IS NOT NULL AND sales_amount > 0)
           AS output_records,
       'success' AS status, 0::BIGINT AS batch_id
FROM (SELECT * FROM sale_messages
      QUALIFY row_number() OVER (
          PARTITION BY sales_id ORDER BY event_time DESC NULLS LAST, msg_partition DESC, msg_offset DESC) = 1)
