WITH hires AS (
    SELECT date_trunc('week', event_time)::DATE AS cohort_week,
           (SELECT min(d.event_time) FROM changes d
            WHERE d.employee_id = h.employee_id AND d.operation = 'D' AND d.change_no > h.change_no) AS left_at
    FROM changes h WHERE operation = 'I'
    QUALIFY change_no = min(change_no) OVER (PARTITION BY employee_id)
),
weeks AS (
    SELECT *, unnest(generate_series(0, ((SELECT max(event_time)::DATE FROM changes) - cohort_week) // 7))::INTEGER
               AS weeks_since
    FROM hires
)
SELECT cohort_week, weeks_since, count(*) AS cohort_size,
       count(*) FILTER (left_at IS NULL OR left_at >= cohort_week + 7 * (weeks_since + 1)) AS retained,
       retained / cohort_size AS retention
FROM weeks GROUP BY 1, 2
