-- Every order record whose customer is current, with the customer's level.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM customer_log WHERE id IS NOT NULL
)
SELECT o.seq AS order_seq, o.id, o.customer_id, r.level AS customer_level
FROM order_log o JOIN r ON r.id = o.customer_id AND r.rn = 1 AND NOT r.deleted
