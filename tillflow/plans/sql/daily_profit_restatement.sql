WITH published AS (
    SELECT region_id, event_time, sales_amount, 0 AS expense_amount
    FROM (SELECT * FROM sale_rows WHERE ingestion_time < '2025-11-03'
          QUALIFY row_number() OVER (
              PARTITION BY sales_id ORDER BY event_time DESC NULLS LAST, ingestion_time DESC, event_id DESC) = 1)
    WHERE sales_id IS NOT NULL AND employee_id IS NOT NULL AND region_id IS NOT NULL AND sales_amount > 0
    UNION ALL
    SELECT region_id, event_time, 0, expense_amount
    FROM (SELECT * FROM expense_rows WHERE ingestion_time < '2025-11-03'
          QUALIFY row_number() OVER (
              PARTITION BY expense_id ORDER BY event_time DESC NULLS LAST, ingestion_time DESC, event_id DESC) = 1)
    WHERE expense_id IS NOT NULL AND region_id IS NOT NULL AND expense_amount > 0
)
SELECT event_time::DATE AS event_date, region_id,
       coalesce(sum(sales_amount) FILTER (was_published), 0)::BIGINT AS published_revenue,
       coalesce(sum(sales_amount) FILTER (NOT was_published), 0)::BIGINT AS restated_revenue,
       coalesce(sum(expense_amount) FILTER (was_published), 0)::BIGINT AS published_expenses,
       coalesce(sum(expense_amount) FILTER (NOT was_published), 0)::BIGINT AS restated_expenses,
       restated_revenue - restated_expenses - published_revenue + published_expenses AS profit_change
FROM (SELECT *, true AS was_published FROM published
      UNION ALL SELECT region_id, event_time, sales_amount, expense_amount, false FROM ledger)
WHERE event_time < '2025-11-03'
GROUP BY 1, 2
HAVING published_revenue != restated_revenue OR published_expenses != restated_expenses
