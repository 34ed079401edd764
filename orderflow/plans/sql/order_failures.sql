-- Each FAIL verdict joined to every record of its order within five minutes, as a FAILED order.
SELECT v.seq AS validation_seq, o.seq AS order_seq, o.id, o.customer_id, 'FAILED' AS state, o.product, o.quantity,
       o.price, greatest(v.ts, o.ts) AS ts, v.check_type
FROM validation_log v JOIN order_log o
  ON o.id = v.order_id AND o.ts BETWEEN v.ts - INTERVAL 5 MINUTE AND v.ts + INTERVAL 5 MINUTE
WHERE v.validation_result = 'FAIL'
