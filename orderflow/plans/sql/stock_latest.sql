-- Current stock level per product: the last row to arrive wins; deletions remove the product.
WITH w AS (
    SELECT product, arg_max({'stock': stock, 'deleted': deleted, 'ts': ts, 'seq': seq}, seq) AS r
    FROM stock_log WHERE product IS NOT NULL GROUP BY product
)
SELECT product, r.stock AS stock, r.ts AS ts, r.seq AS seq FROM w WHERE NOT r.deleted AND r.stock IS NOT NULL
