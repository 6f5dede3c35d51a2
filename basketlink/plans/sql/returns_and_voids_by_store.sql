-- Per store and sale date: lines, returns, their sales, zero-sales lines and promotions.
SELECT store, pos_date, count(*) AS lines,
    count(*) FILTER (WHERE qty < 0) AS return_lines,
    CAST(coalesce(sum(line_sales) FILTER (WHERE qty < 0), 0) AS DECIMAL(28, 2)) AS return_sales,
    count(*) FILTER (WHERE line_sales = 0) AS zero_sales_lines,
    count(*) FILTER (WHERE prod_type = 'Promo') AS promo_lines
FROM pos_lines GROUP BY store, pos_date
