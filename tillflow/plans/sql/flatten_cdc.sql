SELECT event_id, employee_id,
       before_image.employee_name AS before_employee_name,
       before_image.role AS before_role,
       before_image.department AS before_department,
       before_image.region_id AS before_region_id,
       before_image.joining_date AS before_joining_date,
       before_image.salary AS before_salary,
       after_image.employee_name AS after_employee_name,
       after_image.role AS after_role,
       after_image.department AS after_department,
       after_image.region_id AS after_region_id,
       after_image.joining_date AS after_joining_date,
       after_image.salary AS after_salary,
       operation, event_time, ingestion_time
FROM (SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time,
                        make_timestamp(epoch_us(ingestion_time)) AS ingestion_time)
      FROM employee_changes)
