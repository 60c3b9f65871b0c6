SELECT spelling,
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(spelling, ' '), ' ')], ' ')
           AS expense_type,
       expense_count
FROM (SELECT expense_type AS spelling, count(*) AS expense_count FROM expense_events GROUP BY 1)
