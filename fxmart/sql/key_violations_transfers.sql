-- Rounded primary-key values with a null part or held by two or more distinct rows.
WITH d AS (SELECT DISTINCT * FROM transfers),
k AS (SELECT operation_id, make_timestamp(((epoch_us(transaction_dt) + 500000) // 1000000) * 1000000) AS transaction_dt, status FROM d)
SELECT operation_id, transaction_dt, status, count(*) AS n_rows,
       CASE WHEN operation_id IS NULL OR transaction_dt IS NULL OR status IS NULL THEN 'null_key' ELSE 'duplicate' END AS kind
FROM k
GROUP BY operation_id, transaction_dt, status
HAVING count(*) >= 2 OR operation_id IS NULL OR transaction_dt IS NULL OR status IS NULL
