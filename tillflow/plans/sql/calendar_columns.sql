SELECT *, dayname(event_date) AS day,
       (week(event_date) - week(date_trunc('month', event_date)::DATE - 2) + 1)::INTEGER AS week_of_month,
       ((dayofmonth(event_date) + isodow(date_trunc('month', event_date)) - 2) // 7 + 1)::INTEGER
           AS calendar_week_of_month,
       date_trunc('week', event_date)::DATE AS week_start_date, week_start_date - 7 AS last_week_start_date
FROM (SELECT event_time::DATE AS event_date, count(*) AS total_orders, sum(sales_amount)::BIGINT AS total_revenue
      FROM sales WHERE event_time IS NOT NULL GROUP BY 1)
