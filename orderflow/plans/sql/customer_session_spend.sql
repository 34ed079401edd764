-- One row per customer spending session: bounds, order count, total value, last order id.
WITH o AS (
    SELECT * FROM order_log WHERE state = 'CREATED' AND customer_id IS NOT NULL
), flagged AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 1 HOUR THEN 1 ELSE 0 END AS brk
    FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY ts, seq)
), numbered AS (
    SELECT *, sum(brk) OVER (PARTITION BY customer_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sess FROM flagged
)
SELECT customer_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS orders,
       sum(coalesce(quantity, 0) * coalesce(price, 0.0)) AS total,
       arg_max(id, (ts, seq)) AS last_order_id
FROM numbered GROUP BY customer_id, sess
