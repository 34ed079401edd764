-- FRAUD_CHECK verdicts: FAIL once the one-hour session total so far reaches 2000 (NaN never fails).
WITH o AS (
    SELECT * FROM order_log WHERE state = 'CREATED' AND customer_id IS NOT NULL
), flagged AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 1 HOUR THEN 1 ELSE 0 END AS brk
    FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY ts, seq)
), numbered AS (
    SELECT *, sum(brk) OVER (PARTITION BY customer_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sess FROM flagged
), totals AS (
    SELECT *, sum(coalesce(quantity, 0) * coalesce(price, 0.0)) OVER (
        PARTITION BY customer_id, sess ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS running_total
    FROM numbered
)
SELECT seq AS order_seq, id AS order_id, customer_id, running_total, 'FRAUD_CHECK' AS check_type,
       CASE WHEN running_total >= 2000 AND NOT isnan(running_total) THEN 'FAIL' ELSE 'PASS' END AS validation_result,
       ts
FROM totals
