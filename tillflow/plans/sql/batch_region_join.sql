SELECT region_id, city, sum(sales_amount)::BIGINT AS total_revenue, sum(expense_amount)::BIGINT AS total_expenses,
       total_revenue - total_expenses AS profit,
       CASE WHEN total_revenue = 0 THEN 0
            ELSE sign(profit) * ((20000 * abs(profit)::HUGEINT + total_revenue) // (2 * total_revenue))
       END / 100 AS profit_margin
FROM ledger JOIN cities USING (region_id)
GROUP BY region_id, city
