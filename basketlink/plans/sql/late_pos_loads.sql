-- Per store and sale date, lines loaded more than two days after the sale (UTC dates).
WITH l AS (
    SELECT *, CAST(CAST(timezone('UTC', loaded_at) AS DATE) - pos_date AS INTEGER) AS lag_days FROM pos_lines
)
SELECT store, pos_date, count(*) AS late_lines, count(DISTINCT txn_id) AS late_receipts,
    max(lag_days) AS max_lag_days
FROM l WHERE lag_days > 2 GROUP BY store, pos_date
