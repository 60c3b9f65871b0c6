SELECT kind, fact_id, region_id, event_time, sales_amount, expense_amount, event_time::DATE AS event_date,
       dayname(event_date) AS day, date_trunc('week', event_date)::DATE AS week_start_date,
       ((dayofmonth(event_date) + isodow(date_trunc('month', event_date)) - 2) // 7 + 1)::INTEGER AS week_of_month
FROM ledger
