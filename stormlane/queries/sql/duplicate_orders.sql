-- uses: clean_orders
SELECT order_id, sum(copies)::BIGINT AS row_count, count(*) AS version_count,
    count(DISTINCT order_status) AS status_count,
    min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
FROM (SELECT *, count(*) AS copies FROM clean_orders WHERE order_id IS NOT NULL GROUP BY ALL)
GROUP BY order_id
HAVING sum(copies) > 1
