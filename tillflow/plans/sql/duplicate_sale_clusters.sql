WITH RECURSIVE links AS (
    SELECT DISTINCT a.sales_id, b.sales_id AS other_id
    FROM sale_rows a JOIN sale_rows b USING (employee_id, product_id, quantity, sales_amount, event_time)
    WHERE a.sales_id != b.sales_id
),
reached AS (
    SELECT sales_id, sales_id AS other_id FROM links
    UNION
    SELECT reached.sales_id, links.other_id FROM reached JOIN links ON links.sales_id = reached.other_id
)
SELECT sales_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY sales_id
