-- Order records more than one hour behind the greatest earlier-arriving time of their partition.
WITH p AS (
    SELECT seq, partition, ts, max(ts) OVER (
        PARTITION BY partition ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
    FROM order_log
)
SELECT seq, partition, ts, prior_max_ts, coalesce(ts < prior_max_ts - INTERVAL 1 HOUR, false) AS is_late FROM p
