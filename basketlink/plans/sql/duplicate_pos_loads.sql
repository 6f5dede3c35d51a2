-- Receipt lines loaded more than once.
SELECT txn_id, line_no, max(store) AS store, max(pos_date) AS pos_date, count(*) AS copies
FROM pos_lines GROUP BY txn_id, line_no HAVING count(*) > 1
