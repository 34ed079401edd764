-- Five-minute verdict sessions per order id: bounds, records and PASS count.
WITH v AS (
    SELECT * FROM validation_log WHERE order_id IS NOT NULL
), flagged AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS brk
    FROM v WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq)
), numbered AS (
    SELECT *, sum(brk) OVER (PARTITION BY order_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sess FROM flagged
)
SELECT order_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS records,
       count(*) FILTER (WHERE validation_result = 'PASS') AS passes
FROM numbered GROUP BY order_id, sess
