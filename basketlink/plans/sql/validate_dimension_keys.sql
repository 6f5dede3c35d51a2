-- Store numbers and product codes carried by more than one dimension row.
SELECT 'stores' AS table_name, CAST(store AS VARCHAR) AS key_value, count(*) AS row_count
FROM stores GROUP BY store HAVING count(*) > 1
UNION ALL
SELECT 'products' AS table_name, upc AS key_value, count(*) AS row_count
FROM products GROUP BY upc HAVING count(*) > 1
