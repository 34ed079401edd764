-- How far records are behind the greatest time that arrived before them in their partition, per log.
WITH l AS (
    SELECT 'order_log' AS log, seq, partition, epoch_us(ts) AS us FROM order_log
    UNION ALL SELECT 'payment_log', seq, partition, epoch_us(ts) FROM payment_log
    UNION ALL SELECT 'validation_log', seq, partition, epoch_us(ts) FROM validation_log
    UNION ALL SELECT 'stock_log', seq, partition, epoch_us(ts) FROM stock_log
), d AS (
    SELECT log, greatest(0, coalesce(max(us) OVER (
        PARTITION BY log, partition ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - us, 0)) AS delay
    FROM l
), r AS (
    SELECT log, delay, count(*) OVER (PARTITION BY log ORDER BY delay) AS reached, count(*) OVER (PARTITION BY log) AS n
    FROM d
)
SELECT log, count(*) AS records, count(*) FILTER (delay > 0) AS delayed,
       min(delay) FILTER (reached * 100 >= n * 99) AS p99_us,
       min(delay) FILTER (reached * 1000 >= n * 999) AS p999_us, max(delay) AS max_us
FROM r GROUP BY log
