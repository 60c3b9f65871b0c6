SELECT pay_date, employee_id, region_id, 'Salary' AS expense_type,
       trunc((coalesce(salary, 80000) // 12) * factor)::BIGINT AS expense_amount
FROM (SELECT *, CASE region_id WHEN 1 THEN 0.85 WHEN 2 THEN 1.15 WHEN 3 THEN 1.20 WHEN 4 THEN 1.10 WHEN 5 THEN 0.90
                               WHEN 6 THEN 0.80 ELSE 1.0 END::DOUBLE AS factor
      FROM spells WHERE operation != 'D')
JOIN (VALUES (DATE '2025-09-30'), (DATE '2025-10-30'), (DATE '2025-11-30')) AS pay_dates(pay_date)
  ON event_time::DATE <= pay_date AND pay_date < next_time::DATE
