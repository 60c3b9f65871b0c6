SELECT as_of_date, region_id,
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(department, ' '), ' ')], ' ')
           AS department,
       count(*) AS headcount, coalesce(sum(salary), 0)::BIGINT AS total_salary
FROM (SELECT unnest(generate_series(DATE '2025-09-01', DATE '2025-12-21', INTERVAL 1 DAY))::DATE AS as_of_date)
JOIN spells ON event_time::DATE <= as_of_date AND as_of_date < next_time::DATE
WHERE operation != 'D'
GROUP BY 1, 2, 3
