-- Orders exported more than once, within a batch or across batches.
SELECT order_id, count(DISTINCT exported_at) AS batches,
    count(*) - count(DISTINCT (line_no, exported_at)) AS repeated_rows,
    min(exported_at) AS first_export, max(exported_at) AS last_export
FROM order_lines GROUP BY order_id
HAVING count(*) > count(DISTINCT (line_no, exported_at)) OR count(DISTINCT exported_at) > 1
