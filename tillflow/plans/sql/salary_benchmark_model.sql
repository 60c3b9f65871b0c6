WITH centred AS (
    SELECT *, tenure_days - avg(tenure_days) OVER same_role AS extra_days,
           avg(ln(salary)) OVER same_role AS role_level
    FROM (SELECT employee_id, lower(trim(role, ' ')) AS role,
                 (DATE '2025-12-22' - joining_date)::INTEGER AS tenure_days, salary
          FROM staff WHERE role IS NOT NULL AND joining_date IS NOT NULL AND salary > 0)
    WINDOW same_role AS (PARTITION BY role)
)
SELECT employee_id, role, tenure_days, salary,
       exp(role_level + extra_days * coalesce(
           sum(extra_days * (ln(salary) - role_level)) OVER () / nullif(sum(extra_days * extra_days) OVER (), 0), 0))
           AS expected_salary,
       salary / expected_salary AS pay_ratio
FROM centred
