SELECT sales_id, event_time, isodow(event_time) >= 6 AS is_weekend, hour(event_time) BETWEEN 9 AND 17 AS is_daytime,
       day(event_time) <= 5 AS is_salary_period,
       CASE WHEN month_day BETWEEN '10-15' AND '11-15' THEN 2.5
            WHEN month_day >= '12-26' OR month_day <= '01-05' THEN 2.2
            WHEN month_day BETWEEN '01-23' AND '01-26' THEN 1.8
            WHEN month_day BETWEEN '03-10' AND '03-15' THEN 1.6
            WHEN month_day BETWEEN '08-13' AND '08-15' THEN 2.0
            WHEN month_day BETWEEN '09-20' AND '10-10' THEN 2.3
            WHEN event_time IS NOT NULL THEN 1.0 END::DOUBLE AS festival_factor,
       CASE WHEN hour(event_time) BETWEEN 10 AND 15 THEN 1.0
            WHEN hour(event_time) IN (9, 16, 17) THEN 0.8
            WHEN hour(event_time) BETWEEN 18 AND 21 THEN 0.9
            WHEN event_time IS NOT NULL THEN 0.2 END::DOUBLE AS hour_factor
FROM (SELECT *, strftime(event_time, '%m-%d') AS month_day FROM sales)
