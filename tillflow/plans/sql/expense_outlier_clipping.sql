WITH RECURSIVE passes AS (
    SELECT expense_id, coalesce(nullif(expense_type, ''), 'Unlabelled') AS expense_type, expense_amount,
           0 AS round_no, 0::DOUBLE AS z_score
    FROM expenses
    UNION ALL
    SELECT expense_id, expense_type, expense_amount, round_no + 1,
           CASE WHEN min(expense_amount) OVER same_type = max(expense_amount) OVER same_type THEN 0
                ELSE (ln(expense_amount) - avg(ln(expense_amount)) OVER same_type)
                     / stddev_pop(ln(expense_amount)) OVER same_type END
    FROM passes WHERE abs(z_score) <= 3 + 1e-9 AND round_no < 10
    WINDOW same_type AS (PARTITION BY expense_type)
)
SELECT * FROM passes WHERE abs(z_score) > 3 + 1e-9
