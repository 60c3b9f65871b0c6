-- The views that the statements in this folder build on. The dialect is DuckDB's, and all times are UTC without a zone.
WITH raw_messages AS (
    SELECT entity, decode(msg_key) AS msg_key, decode(msg_value) AS msg_value, topic, msg_partition, msg_offset,
           make_timestamp(epoch_us(msg_time)) AS msg_time
    FROM (SELECT 'sales' AS entity, * FROM sales_topic
          UNION ALL SELECT 'expenses', * FROM expenses_topic
          UNION ALL SELECT 'employees', * FROM employees_topic
          UNION ALL SELECT 'regions', * FROM regions_topic)
),
payloads AS (
    SELECT *,
           CASE WHEN json_type(body->'event_id') = 'VARCHAR' THEN body->>'event_id' END AS event_id,
           TRY_CAST(regexp_extract(body->'employee_id', '^-?\d+$') AS BIGINT) AS employee_id,
           TRY_CAST(regexp_extract(body->'region_id', '^-?\d+$') AS BIGINT) AS region_id,
           try_strptime(body->>'event_time', ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) AS event_time,
           try_strptime(body->>'ingestion_time', ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) AS ingestion_time
    FROM (SELECT *, CASE WHEN json_valid(msg_value) THEN CASE WHEN json_type(msg_value) = 'OBJECT'
                    THEN msg_value::JSON END END AS body
          FROM raw_messages)
),
sale_messages AS (
    SELECT msg_partition, msg_offset, msg_time,
           TRY_CAST(regexp_extract(body->'sales_id', '^-?\d+$') AS BIGINT) AS sales_id, employee_id, region_id,
           TRY_CAST(regexp_extract(body->'product_id', '^-?\d+$') AS BIGINT) AS product_id,
           TRY_CAST(regexp_extract(body->'quantity', '^-?\d+$') AS INTEGER) AS quantity,
           TRY_CAST(regexp_extract(body->'sales_amount', '^-?\d+$') AS BIGINT) AS sales_amount, event_time
    FROM payloads WHERE entity = 'sales'
),
expense_messages AS (
    SELECT msg_partition, msg_offset, msg_time,
           TRY_CAST(regexp_extract(body->'expense_id', '^-?\d+$') AS BIGINT) AS expense_id, employee_id, region_id,
           CASE WHEN json_type(body->'expense_type') = 'VARCHAR' THEN body->>'expense_type' END AS expense_type,
           TRY_CAST(regexp_extract(body->'expense_amount', '^-?\d+$') AS BIGINT) AS expense_amount, event_time
    FROM payloads WHERE entity = 'expenses'
),
region_messages AS (
    SELECT msg_partition, msg_offset, region_id, event_time,
           CASE WHEN json_type(body->'region_name') = 'VARCHAR' THEN array_to_string(
               [upper(w[1]) || lower(w[2:]) FOR w IN string_split(body->>'region_name', ' ')], ' ') END AS city
    FROM payloads WHERE entity = 'regions'
),
change_messages AS (
    SELECT msg_partition, msg_offset, msg_time, event_id, employee_id,
           images[1] AS before_image, images[2] AS after_image,
           CASE WHEN json_type(body->'operation') = 'VARCHAR' THEN body->>'operation' END AS operation,
           event_time, ingestion_time
    FROM (SELECT *, [{
              employee_name: CASE WHEN json_type(i->'employee_name') = 'VARCHAR' THEN i->>'employee_name' END,
              role: CASE WHEN json_type(i->'role') = 'VARCHAR' THEN i->>'role' END,
              department: CASE WHEN json_type(i->'department') = 'VARCHAR' THEN i->>'department' END,
              region_id: TRY_CAST(regexp_extract(i->'region_id', '^-?\d+$') AS BIGINT),
              joining_date: try_strptime(i->>'joining_date', '%Y-%m-%d')::DATE,
              salary: TRY_CAST(regexp_extract(i->'salary', '^-?\d+$') AS BIGINT)
          } FOR i IN [(body->'before'), (body->'after')]] AS images
          FROM payloads WHERE entity = 'employees')
),
sale_rows AS (
    SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time,
                      make_timestamp(epoch_us(ingestion_time)) AS ingestion_time)
    FROM sale_events
),
expense_rows AS (
    SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time,
                      make_timestamp(epoch_us(ingestion_time)) AS ingestion_time)
    FROM expense_events
),
change_rows AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time,
                               make_timestamp(epoch_us(ingestion_time)) AS ingestion_time)
    FROM employee_changes
),
sale_lines AS (
    SELECT * FROM sale_rows WHERE sales_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sales_id ORDER BY event_time DESC NULLS LAST, ingestion_time DESC, event_id DESC) = 1
),
sales AS (
    SELECT * FROM sale_lines WHERE employee_id IS NOT NULL AND region_id IS NOT NULL AND sales_amount > 0
),
expenses AS (
    SELECT * REPLACE (array_to_string(
        [upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(expense_type, ' '), ' ')], ' ') AS expense_type)
    FROM (SELECT * FROM expense_rows
          QUALIFY row_number() OVER (
              PARTITION BY expense_id ORDER BY event_time DESC NULLS LAST, ingestion_time DESC, event_id DESC) = 1)
    WHERE expense_id IS NOT NULL AND region_id IS NOT NULL AND expense_amount > 0
),
ledger AS (
    SELECT 'sale' AS kind, sales_id AS fact_id, employee_id, region_id, event_time, sales_amount,
           0::BIGINT AS expense_amount
    FROM sales
    UNION ALL
    SELECT 'expense', expense_id, employee_id, region_id, event_time, 0, expense_amount FROM expenses
),
cities AS (
    SELECT region_id,
           array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(region_name, ' ')], ' ') AS city
    FROM region_events
    QUALIFY row_number() OVER (
        PARTITION BY region_id ORDER BY event_time DESC NULLS LAST, ingestion_time DESC, event_id DESC) = 1
),
changes AS (
    SELECT *, after_image.employee_name, after_image.role, after_image.department, after_image.region_id,
           after_image.joining_date, after_image.salary,
           sha256(concat_ws('||', employee_id, event_time, operation)) AS surrogate_key,
           row_number() OVER (PARTITION BY employee_id ORDER BY event_time, ingestion_time, event_id) AS change_no
    FROM change_rows WHERE employee_id IS NOT NULL AND event_time IS NOT NULL AND operation IN ('I', 'U', 'D')
),
first_hires AS (
    SELECT * FROM changes WHERE operation = 'I' QUALIFY change_no = min(change_no) OVER (PARTITION BY employee_id)
),
archived_dimension AS (
    SELECT surrogate_key, employee_id, employee_name, role, department, region_id, joining_date, salary,
           event_time::DATE AS start_date, (lead(event_time) OVER career)::DATE AS end_date,
           end_date IS NULL AS is_curr, lead(operation) OVER career IS NOT DISTINCT FROM 'D' AS is_del
    FROM (SELECT * FROM changes
          QUALIFY change_no = max(change_no) OVER (PARTITION BY employee_id, event_time, operation))
    WINDOW career AS (PARTITION BY employee_id ORDER BY change_no)
    QUALIFY operation != 'D'
),
last_change_messages AS (
    SELECT * FROM change_messages
    WHERE employee_id IS NOT NULL AND event_time IS NOT NULL AND operation IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (
        PARTITION BY employee_id
        ORDER BY event_time DESC, ingestion_time DESC NULLS LAST, event_id DESC NULLS LAST, operation DESC,
                 after_image.employee_name DESC NULLS LAST, after_image.role DESC NULLS LAST,
                 after_image.department DESC NULLS LAST, after_image.region_id DESC NULLS LAST,
                 after_image.joining_date DESC NULLS LAST, after_image.salary DESC NULLS LAST) = 1
),
spells AS (
    SELECT *, lead(event_time, 1, 'infinity') OVER (PARTITION BY employee_id ORDER BY change_no) AS next_time
    FROM changes
),
staff AS (
    SELECT * FROM spells WHERE next_time = 'infinity' AND operation != 'D'
)
