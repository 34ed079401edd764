-- Every verdict at which its five-minute session holds three or more PASS verdicts so far.
WITH v AS (
    SELECT * FROM validation_log WHERE order_id IS NOT NULL
), flagged AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS brk
    FROM v WINDOW w AS (PARTITION BY order_id ORDER BY ts, seq)
), numbered AS (
    SELECT *, sum(brk) OVER (PARTITION BY order_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sess FROM flagged
), counted AS (
    SELECT *, sum(CASE WHEN validation_result = 'PASS' THEN 1 ELSE 0 END) OVER (
        PARTITION BY order_id, sess ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS passes
    FROM numbered
)
SELECT seq AS validation_seq, order_id, ts, passes FROM counted WHERE passes >= 3
