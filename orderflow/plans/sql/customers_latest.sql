-- Current record per customer: the last row to arrive wins; a tombstone removes the customer.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM customer_log WHERE id IS NOT NULL
)
SELECT id, first_name, last_name, email, address, level, ts, seq FROM r WHERE rn = 1 AND NOT deleted
