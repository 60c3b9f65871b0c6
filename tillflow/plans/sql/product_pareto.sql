SELECT *, row_number() OVER so_far AS place,
       sum(total_revenue) OVER so_far / nullif(sum(total_revenue) OVER (), 0) AS cumulative_share,
       5 * (sum(total_revenue) OVER so_far - total_revenue) < 4 * sum(total_revenue) OVER () AS is_core
FROM (SELECT product_id, unit_price IS NOT NULL AS is_listed, coalesce(sum(sales_amount), 0)::BIGINT AS total_revenue
      FROM sales FULL JOIN product_prices USING (product_id) WHERE product_id IS NOT NULL GROUP BY 1, 2)
WINDOW so_far AS (ORDER BY total_revenue DESC, product_id)
