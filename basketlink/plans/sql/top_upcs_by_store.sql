-- Each store's five most scanned codes (ties at the boundary kept) and their shares.
WITH per AS (SELECT store, upc, count(*) AS lines FROM pos_lines WHERE upc IS NOT NULL GROUP BY store, upc),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY store ORDER BY lines DESC) AS upc_rank,
        sum(lines) OVER (PARTITION BY store) AS store_lines
    FROM per
)
SELECT store, upc, lines, CAST(upc_rank AS INTEGER) AS upc_rank, CAST(lines AS DOUBLE) / store_lines AS share
FROM ranked WHERE upc_rank <= 5
