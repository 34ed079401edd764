-- Every order record paired with every payment for it within one minute either side.
SELECT o.seq AS order_seq, p.seq AS payment_seq, o.id AS order_id, p.id AS payment_id, o.customer_id, o.state,
       o.quantity, o.price, p.amount, p.ccy, greatest(o.ts, p.ts) AS ts
FROM order_log o JOIN payment_log p
  ON p.order_id = o.id AND p.ts BETWEEN o.ts - INTERVAL 1 MINUTE AND o.ts + INTERVAL 1 MINUTE
