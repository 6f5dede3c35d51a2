-- Reference formulation of the three-pass order-to-receipt matching in plain SQL:
-- every order line is paired with every receipt line (no pre-aggregation), and
-- ratios are rounded half to even in integer arithmetic.
WITH
ol AS (
    SELECT order_id, line_no, store,
        CASE WHEN regexp_matches(delivery_date, '^(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2})')
             THEN TRY_CAST(replace(substr(delivery_date, 1, 10), '/', '-') AS DATE) END AS delivery_date,
        CASE WHEN length(upc_raw) > 8 THEN substr(upc_raw, 1, length(upc_raw) - 1) ELSE upc_raw END AS upc,
        CASE WHEN qty = 0 THEN
            CAST(CAST(sign(revenue) * sign(unit_price)
                 * (CASE WHEN (CAST(abs(unit_price) * 100 AS HUGEINT)) = 0 THEN NULL ELSE ((100*(CAST(abs(revenue) * 100 AS HUGEINT)))//(CAST(abs(unit_price) * 100 AS HUGEINT))) + CASE WHEN 2*((100*(CAST(abs(revenue) * 100 AS HUGEINT)))%(CAST(abs(unit_price) * 100 AS HUGEINT))) > (CAST(abs(unit_price) * 100 AS HUGEINT)) OR (2*((100*(CAST(abs(revenue) * 100 AS HUGEINT)))%(CAST(abs(unit_price) * 100 AS HUGEINT))) = (CAST(abs(unit_price) * 100 AS HUGEINT)) AND ((100*(CAST(abs(revenue) * 100 AS HUGEINT)))//(CAST(abs(unit_price) * 100 AS HUGEINT)))%2 = 1) THEN 1 ELSE 0 END END) AS DECIMAL(38, 0)) * 0.01
                 AS DECIMAL(18, 2))
        ELSE qty END AS qty,
        revenue,
        CASE WHEN fulfilled_type IS NULL THEN NULL
             WHEN fulfilled_type IN ('Substitution Item', 'Substitution Item - special request') THEN 1 ELSE 0 END AS substituted
    FROM order_lines
    WHERE qty IS NOT NULL AND is_redelivered = 'false' AND item <> 'Bag Fee'
),
ot AS (
    SELECT order_id, count(*) AS order_line_count,
        CASE WHEN count(qty) = count(*) THEN sum(qty) END AS order_qty,
        CASE WHEN count(revenue) = count(*) THEN sum(revenue) END AS order_sales,
        CASE WHEN count(substituted) = count(*) THEN CAST(sum(substituted) AS BIGINT) END AS substituted_count
    FROM ol GROUP BY order_id
),
o AS (
    SELECT ol.*, s.city, ot.order_line_count, ot.order_qty, ot.order_sales, ot.substituted_count
    FROM ol JOIN ot USING (order_id) LEFT JOIN stores s ON s.store = ol.store
),
win AS (SELECT min(delivery_date) - 2 AS s, min(delivery_date) + 6 AS e FROM o),
excl AS (
    SELECT DISTINCT upc FROM products
    WHERE lower(description) LIKE 'crv%' OR contains(lower(description), ' fee ')
       OR contains(lower(description), ' reusable bag ')
),
pl AS (
    SELECT p.txn_id, p.line_no, p.pos_date, p.store, s.city, p.upc, p.qty, p.line_sales, p.account,
        CASE WHEN substr(p.account, 1, 4) IN ('5391', '5553') THEN 1 ELSE 0 END AS is_tender
    FROM pos_lines p JOIN stores s ON s.store = p.store CROSS JOIN win
    WHERE p.pos_date BETWEEN win.s AND win.e
      AND p.qty > 0 AND p.line_sales > 0 AND (p.prod_type IS NULL OR p.prod_type <> 'Promo')
      AND p.upc IS NOT NULL AND p.upc NOT IN ('487', '85249700848')
      AND s.city IS NOT NULL AND EXISTS (SELECT 1 FROM o WHERE o.city = s.city)
      AND NOT EXISTS (SELECT 1 FROM excl WHERE excl.upc = p.upc)
),
pt AS (
    SELECT txn_id, upc, count(*) AS pos_line_count, sum(qty) AS pos_qty, sum(line_sales) AS pos_sales
    FROM pl GROUP BY txn_id, upc
),
p AS (SELECT pl.*, pt.pos_line_count, pt.pos_qty, pt.pos_sales FROM pl JOIN pt USING (txn_id, upc)),
ov AS (
    SELECT o.store, o.order_id, p.txn_id, count(*) AS matched_count,
        CAST(sum(p.is_tender) AS DOUBLE) / count(*) AS is_tender,
        CAST(max(o.order_sales) AS DOUBLE) AS order_sales
    FROM o JOIN p ON o.store = p.store AND o.upc = p.upc
    GROUP BY o.store, o.order_id, p.txn_id
),
sl AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, rank() OVER (PARTITION BY store, order_id
                               ORDER BY is_tender DESC NULLS LAST, matched_count DESC NULLS LAST) AS rk
        FROM ov)
    WHERE rk = 1
),
oh AS (
    SELECT order_id, delivery_date, order_line_count, order_qty, substituted_count FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_no, delivery_date NULLS FIRST) AS rn FROM o)
    WHERE rn = 1
),
rh AS (
    SELECT txn_id, pos_date, city, pos_line_count, pos_qty, pos_sales FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY line_no, upc) AS rn FROM p)
    WHERE rn = 1
),
c1 AS (
    SELECT sl.store, rh.city, sl.order_id, sl.txn_id, oh.delivery_date, rh.pos_date,
        CAST(rh.pos_date - oh.delivery_date AS INTEGER) AS date_diff,
        sl.is_tender, oh.order_line_count, sl.matched_count,
        ((CASE WHEN (oh.order_line_count) = 0 THEN NULL ELSE ((100*(sl.matched_count))//(oh.order_line_count)) + CASE WHEN 2*((100*(sl.matched_count))%(oh.order_line_count)) > (oh.order_line_count) OR (2*((100*(sl.matched_count))%(oh.order_line_count)) = (oh.order_line_count) AND ((100*(sl.matched_count))//(oh.order_line_count))%2 = 1) THEN 1 ELSE 0 END END) / 100.0) AS match_ratio,
        CAST(rh.pos_line_count AS DOUBLE) AS pos_line_count, oh.substituted_count,
        ((CASE WHEN (rh.pos_line_count) = 0 THEN NULL ELSE ((100*(oh.order_line_count))//(rh.pos_line_count)) + CASE WHEN 2*((100*(oh.order_line_count))%(rh.pos_line_count)) > (rh.pos_line_count) OR (2*((100*(oh.order_line_count))%(rh.pos_line_count)) = (rh.pos_line_count) AND ((100*(oh.order_line_count))//(rh.pos_line_count))%2 = 1) THEN 1 ELSE 0 END END) / 100.0) AS line_ratio,
        CAST(oh.order_qty AS DOUBLE) AS order_qty, CAST(rh.pos_qty AS DOUBLE) AS pos_qty,
        CAST(abs(oh.order_qty - rh.pos_qty) AS DOUBLE) AS qty_diff,
        sl.order_sales, CAST(rh.pos_sales AS DOUBLE) AS pos_sales
    FROM sl LEFT JOIN oh USING (order_id) LEFT JOIN rh USING (txn_id)
),
m1 AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, rank() OVER (PARTITION BY order_id ORDER BY is_tender DESC NULLS LAST, qty_diff ASC NULLS LAST,
            match_ratio DESC NULLS LAST, abs(line_ratio) DESC NULLS LAST, abs(date_diff) ASC NULLS LAST) AS rk
        FROM c1)
    WHERE rk = 1 AND is_tender IS NOT NULL AND qty_diff IS NOT NULL AND match_ratio IS NOT NULL
      AND line_ratio IS NOT NULL AND date_diff IS NOT NULL
),
u1 AS (
    SELECT DISTINCT order_id FROM o
    WHERE order_id NOT IN (SELECT order_id FROM m1 WHERE is_tender = 1 AND qty_diff < 2)
),
c2raw AS (
    SELECT o.store, o.order_id, p.txn_id, p.pos_date, o.delivery_date, o.city,
        count(*) AS matched_count, sum(p.is_tender) AS st, sum(p.pos_qty) AS sq,
        sum(p.pos_line_count) AS slc, sum(p.pos_sales) AS ss,
        max(o.order_line_count) AS olc, max(o.order_qty) AS oq, max(o.order_sales) AS os,
        max(o.substituted_count) AS sc
    FROM o JOIN p ON o.city = p.city AND o.upc = p.upc
    WHERE p.is_tender = 1 AND o.order_id IN (SELECT order_id FROM u1)
    GROUP BY o.store, o.order_id, p.txn_id, p.pos_date, o.delivery_date, o.city
),
c2 AS (
    SELECT store, city, order_id, txn_id, delivery_date, pos_date,
        CAST(pos_date - delivery_date AS INTEGER) AS date_diff,
        CAST(st AS DOUBLE) / matched_count AS is_tender, olc AS order_line_count, matched_count,
        ((CASE WHEN (olc) = 0 THEN NULL ELSE ((100*(matched_count))//(olc)) + CASE WHEN 2*((100*(matched_count))%(olc)) > (olc) OR (2*((100*(matched_count))%(olc)) = (olc) AND ((100*(matched_count))//(olc))%2 = 1) THEN 1 ELSE 0 END END) / 100.0) AS match_ratio,
        CAST(slc AS DOUBLE) / matched_count AS pos_line_count, sc AS substituted_count,
        ((CASE WHEN (slc) = 0 THEN NULL ELSE ((100*(CAST(olc AS HUGEINT) * matched_count))//(slc)) + CASE WHEN 2*((100*(CAST(olc AS HUGEINT) * matched_count))%(slc)) > (slc) OR (2*((100*(CAST(olc AS HUGEINT) * matched_count))%(slc)) = (slc) AND ((100*(CAST(olc AS HUGEINT) * matched_count))//(slc))%2 = 1) THEN 1 ELSE 0 END END) / 100.0) AS line_ratio,
        CAST(oq AS DOUBLE) AS order_qty, CAST(sq * 100 AS DOUBLE) / (matched_count * 100) AS pos_qty,
        ((CASE WHEN (CAST(matched_count AS HUGEINT) * 100) = 0 THEN NULL ELSE ((100*(CAST(abs(oq * matched_count - sq) * 100 AS HUGEINT)))//(CAST(matched_count AS HUGEINT) * 100)) + CASE WHEN 2*((100*(CAST(abs(oq * matched_count - sq) * 100 AS HUGEINT)))%(CAST(matched_count AS HUGEINT) * 100)) > (CAST(matched_count AS HUGEINT) * 100) OR (2*((100*(CAST(abs(oq * matched_count - sq) * 100 AS HUGEINT)))%(CAST(matched_count AS HUGEINT) * 100)) = (CAST(matched_count AS HUGEINT) * 100) AND ((100*(CAST(abs(oq * matched_count - sq) * 100 AS HUGEINT)))//(CAST(matched_count AS HUGEINT) * 100))%2 = 1) THEN 1 ELSE 0 END END) / 100.0) AS qty_diff,
        CAST(os AS DOUBLE) AS order_sales, CAST(ss * 100 AS DOUBLE) / (matched_count * 100) AS pos_sales
    FROM c2raw
),
m2 AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, rank() OVER (PARTITION BY order_id ORDER BY matched_count DESC NULLS LAST, qty_diff ASC NULLS LAST) AS rk
        FROM c2)
    WHERE rk = 1 AND matched_count IS NOT NULL AND qty_diff IS NOT NULL
),
m3 AS (
    SELECT DISTINCT * EXCLUDE (rk) FROM (
        SELECT *, rank() OVER (PARTITION BY order_id ORDER BY matched_count DESC NULLS LAST, qty_diff ASC NULLS LAST,
            abs(line_ratio) DESC NULLS LAST, abs(date_diff) ASC NULLS LAST) AS rk
        FROM (SELECT * FROM m1 UNION ALL SELECT * FROM m2))
    WHERE rk = 1 AND matched_count IS NOT NULL AND qty_diff IS NOT NULL AND line_ratio IS NOT NULL
      AND date_diff IS NOT NULL
),
u2 AS (
    SELECT DISTINCT order_id FROM o
    WHERE order_id NOT IN (SELECT order_id FROM m3 WHERE is_tender = 1 AND qty_diff < 1)
),
o3 AS (
    SELECT DISTINCT store, order_id, order_line_count, order_sales, order_qty, delivery_date, substituted_count
    FROM o WHERE order_id IN (SELECT order_id FROM u2)
),
p3 AS (
    SELECT DISTINCT store, city, txn_id, pos_date, pos_sales, is_tender, pos_qty, pos_line_count
    FROM p WHERE is_tender = 1
),
m4 AS (
    SELECT DISTINCT o3.store, p3.city, o3.order_id, p3.txn_id, o3.delivery_date, p3.pos_date,
        CAST(p3.pos_date - o3.delivery_date AS INTEGER) AS date_diff,
        CAST(p3.is_tender AS DOUBLE) AS is_tender, o3.order_line_count, o3.order_line_count AS matched_count,
        CAST(1.0 AS DOUBLE) AS match_ratio, CAST(p3.pos_line_count AS DOUBLE) AS pos_line_count,
        o3.substituted_count, ((CASE WHEN (p3.pos_line_count) = 0 THEN NULL ELSE ((100*(o3.order_line_count))//(p3.pos_line_count)) + CASE WHEN 2*((100*(o3.order_line_count))%(p3.pos_line_count)) > (p3.pos_line_count) OR (2*((100*(o3.order_line_count))%(p3.pos_line_count)) = (p3.pos_line_count) AND ((100*(o3.order_line_count))//(p3.pos_line_count))%2 = 1) THEN 1 ELSE 0 END END) / 100.0) AS line_ratio,
        CAST(o3.order_qty AS DOUBLE) AS order_qty, CAST(p3.pos_qty AS DOUBLE) AS pos_qty,
        CAST(abs(o3.order_qty - p3.pos_qty) AS DOUBLE) AS qty_diff,
        CAST(o3.order_sales AS DOUBLE) AS order_sales, CAST(o3.order_sales AS DOUBLE) AS pos_sales
    FROM o3 JOIN p3 ON o3.store = p3.store AND o3.order_sales = p3.pos_sales
),
final AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, rank() OVER (PARTITION BY order_id ORDER BY is_tender DESC NULLS LAST,
            (order_sales - pos_sales) ASC NULLS LAST, qty_diff ASC NULLS LAST, abs(line_ratio) DESC NULLS LAST,
            abs(date_diff) ASC NULLS LAST, matched_count ASC NULLS LAST) AS rk
        FROM (SELECT DISTINCT * FROM (SELECT * FROM m4 UNION ALL SELECT * FROM m3)))
    WHERE rk = 1 AND is_tender IS NOT NULL AND (order_sales - pos_sales) IS NOT NULL AND qty_diff IS NOT NULL
      AND line_ratio IS NOT NULL AND date_diff IS NOT NULL AND matched_count IS NOT NULL
)
SELECT store, city, order_id, txn_id, delivery_date, pos_date, date_diff, is_tender, order_line_count,
    matched_count, match_ratio, pos_line_count, substituted_count, line_ratio, order_qty, pos_qty, qty_diff,
    order_sales, pos_sales
FROM m4
