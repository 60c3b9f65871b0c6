SELECT employee_id, role, salary, band[1]::BIGINT AS band_min, band[2]::BIGINT AS band_max,
       CASE WHEN salary < band_min THEN 'below' WHEN salary > band_max THEN 'above'
            WHEN salary IS NOT NULL THEN 'within' END AS standing
FROM (SELECT *, CASE WHEN role ILIKE '%associate%' THEN [50000, 80000]
                     WHEN role ILIKE '%manager%' THEN [140000, 200000]
                     WHEN role ILIKE '%senior%' OR role ILIKE '%lead%' THEN [110000, 160000]
                     WHEN role ILIKE '%coordinator%' THEN [75000, 105000]
                     WHEN role ILIKE '%executive%' THEN [70000, 110000]
                     WHEN role ILIKE '%specialist%' THEN [80000, 120000]
                     ELSE [60000, 100000] END AS band
      FROM staff)
