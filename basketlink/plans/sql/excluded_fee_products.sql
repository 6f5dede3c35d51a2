-- Product master rows marked as deposit, fee or bag, with the first rule that applies.
SELECT upc, description,
    CASE WHEN lower(description) LIKE 'crv%' THEN 'crv'
         WHEN contains(lower(description), ' fee ') THEN 'fee'
         ELSE 'bag' END AS rule
FROM products
WHERE lower(description) LIKE 'crv%' OR contains(lower(description), ' fee ')
   OR contains(lower(description), ' reusable bag ')
