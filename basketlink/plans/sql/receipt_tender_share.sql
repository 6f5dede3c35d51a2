-- Per receipt: lines, lines paid with the platform's cards, their share, and whether tenders mix.
SELECT txn_id, count(*) AS line_count,
    count(*) FILTER (WHERE substr(account, 1, 4) IN ('5391', '5553')) AS tender_lines,
    CAST(count(*) FILTER (WHERE substr(account, 1, 4) IN ('5391', '5553')) AS DOUBLE) / count(*) AS tender_share,
    count(*) FILTER (WHERE substr(account, 1, 4) IN ('5391', '5553')) > 0
        AND count(*) FILTER (WHERE substr(account, 1, 4) IN ('5391', '5553')) < count(*) AS mixed
FROM pos_lines GROUP BY txn_id
