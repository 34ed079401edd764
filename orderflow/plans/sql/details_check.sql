-- ORDER_DETAILS_CHECK verdicts: FAIL for a negative quantity or price (null as 0).
SELECT seq AS order_seq, id AS order_id, 'ORDER_DETAILS_CHECK' AS check_type,
       CASE WHEN coalesce(quantity, 0) < 0 OR coalesce(price, 0.0) < 0 THEN 'FAIL' ELSE 'PASS' END AS validation_result,
       ts
FROM order_log WHERE state = 'CREATED'
