-- Account-merge keys, after rounding, held by two or more distinct rows.
WITH d AS (SELECT DISTINCT * FROM transfers),
k AS (SELECT operation_id, account_number_from, account_number_to, make_timestamp(((epoch_us(transaction_dt) + 500000) // 1000000) * 1000000) AS transaction_dt, status FROM d)
SELECT operation_id, account_number_from, account_number_to, transaction_dt, count(*) AS n_rows,
       coalesce(list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))), []) AS statuses
FROM k
WHERE operation_id IS NOT NULL AND account_number_from IS NOT NULL AND account_number_to IS NOT NULL AND transaction_dt IS NOT NULL
GROUP BY operation_id, account_number_from, account_number_to, transaction_dt
HAVING count(*) >= 2
