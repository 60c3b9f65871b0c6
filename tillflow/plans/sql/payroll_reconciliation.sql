WITH pay_dates(pay_date) AS (VALUES (DATE '2025-09-30'), (DATE '2025-10-30'), (DATE '2025-11-30')),
due AS (
    SELECT pay_date, employee_id, true AS is_due
    FROM spells JOIN pay_dates ON event_time::DATE <= pay_date AND pay_date < next_time::DATE WHERE operation != 'D'
),
paid AS (
    SELECT pay_date, employee_id, count(*) AS bookings, sum(expense_amount) AS booked
    FROM expenses JOIN pay_dates ON event_time::DATE = pay_date
    WHERE employee_id IS NOT NULL AND expense_type = 'Salary' GROUP BY 1, 2
)
SELECT pay_date, employee_id, coalesce(bookings, 0) AS payments, coalesce(booked, 0)::BIGINT AS paid_amount,
       CASE WHEN is_due IS NULL THEN 'not_due' WHEN bookings IS NULL THEN 'unpaid'
            WHEN bookings > 1 THEN 'paid_repeatedly' END AS finding
FROM due FULL JOIN paid USING (pay_date, employee_id)
WHERE finding IS NOT NULL
