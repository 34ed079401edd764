-- Each CREATED order with the stock row in force for its product (stock first on equal times).
WITH o AS (SELECT * FROM order_log WHERE state = 'CREATED' AND product IS NOT NULL),
m AS (
    SELECT o.seq AS order_seq, o.id AS order_id, o.product, o.quantity, o.ts,
           arg_max({'stock': s.stock, 'deleted': s.deleted, 'seq': s.seq}, (s.ts, s.seq)) AS r
    FROM o JOIN stock_log s ON s.product = o.product AND s.ts <= o.ts
    GROUP BY ALL
)
SELECT order_seq, order_id, product, quantity, ts, r.stock AS stock, r.seq AS stock_seq
FROM m WHERE NOT r.deleted AND r.stock IS NOT NULL
