SELECT expense_id, region_id, expense_type, expense_amount,
       CASE WHEN expense_type IS DISTINCT FROM 'Logistics' THEN 1.0
            WHEN month_day BETWEEN '10-15' AND '11-15' THEN 2.2
            WHEN month_day >= '12-26' OR month_day <= '01-05' THEN 1.9
            WHEN month_day BETWEEN '09-20' AND '10-10' THEN 2.0
            WHEN month_day BETWEEN '08-13' AND '08-15' THEN 1.6 ELSE 1.0 END::DOUBLE AS season_factor,
       CASE region_id WHEN 1 THEN 0.85 WHEN 2 THEN 1.15 WHEN 3 THEN 1.20 WHEN 4 THEN 1.10 WHEN 5 THEN 0.90
                      WHEN 6 THEN 0.80 ELSE 1.0 END::DOUBLE AS region_factor,
       trunc(trunc(expense_amount * season_factor) * region_factor)::BIGINT AS adjusted_amount
FROM (SELECT *, strftime(event_time, '%m-%d') AS month_day FROM expenses)
