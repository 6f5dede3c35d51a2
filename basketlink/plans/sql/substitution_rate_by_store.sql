-- Per store over kept order lines: lines, substituted and unknown lines, substitution rate.
WITH kept AS (
    SELECT store, CASE WHEN fulfilled_type IS NULL THEN NULL
                       WHEN fulfilled_type IN ('Substitution Item', 'Substitution Item - special request') THEN 1
                       ELSE 0 END AS substituted
    FROM order_lines WHERE qty IS NOT NULL AND is_redelivered = 'false' AND item <> 'Bag Fee'
)
SELECT store, count(*) AS lines, count(*) FILTER (WHERE substituted = 1) AS substituted_lines,
    count(*) FILTER (WHERE substituted IS NULL) AS unknown_lines,
    CASE WHEN count(*) - count(*) FILTER (WHERE substituted IS NULL) = 0 THEN NULL
         ELSE CAST(count(*) FILTER (WHERE substituted = 1) AS DOUBLE)
              / (count(*) - count(*) FILTER (WHERE substituted IS NULL)) END AS substitution_rate
FROM kept GROUP BY store
