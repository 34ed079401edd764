-- One FAILED record per order id: its first FAIL-verdict pairing by (later time, verdict seq, order seq).
WITH pairs AS (
    SELECT o.id, o.customer_id, o.product, o.quantity, o.price, 'FAILED' AS state, greatest(v.ts, o.ts) AS ts,
           v.seq AS validation_seq, o.seq AS order_seq
    FROM validation_log v JOIN order_log o
      ON o.id = v.order_id AND o.ts BETWEEN v.ts - INTERVAL 5 MINUTE AND v.ts + INTERVAL 5 MINUTE
    WHERE v.validation_result = 'FAIL'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts, validation_seq, order_seq) AS rn FROM pairs
)
SELECT id, customer_id, product, quantity, price, state, ts, validation_seq, order_seq FROM ranked WHERE rn = 1
