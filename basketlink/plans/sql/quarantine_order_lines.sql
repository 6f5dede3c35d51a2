-- Export lines that order preparation drops, with the first reason.
SELECT *, CASE WHEN qty IS NULL THEN 'qty_missing'
               WHEN is_redelivered IS NULL OR is_redelivered <> 'false' THEN 'redelivered'
               WHEN item IS NULL THEN 'item_missing'
               ELSE 'bag_fee' END AS reason
FROM order_lines
WHERE qty IS NULL OR is_redelivered IS NULL OR is_redelivered <> 'false' OR item IS NULL OR item = 'Bag Fee'
