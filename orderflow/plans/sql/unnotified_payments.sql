-- Payments without an order record within one minute whose customer is current, and what they lack.
WITH c AS (
    SELECT id FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM customer_log)
    WHERE rn = 1 AND NOT deleted
), p AS (
    SELECT p.seq, p.id, p.order_id, p.amount, p.ccy, p.ts, min(abs(epoch_us(o.ts) - epoch_us(p.ts))) AS nearest_us,
           count(*) FILTER (c.id IS NOT NULL AND abs(epoch_us(o.ts) - epoch_us(p.ts)) <= 60000000) AS notified
    FROM payment_log p LEFT JOIN order_log o ON o.id = p.order_id LEFT JOIN c ON c.id = o.customer_id
    GROUP BY ALL
)
SELECT seq AS payment_seq, id AS payment_id, order_id, amount, ccy, ts, nearest_us,
       CASE WHEN nearest_us IS NULL THEN 'no order' WHEN nearest_us > 60000000 THEN 'outside window'
            ELSE 'no customer' END AS reason
FROM p WHERE notified = 0
