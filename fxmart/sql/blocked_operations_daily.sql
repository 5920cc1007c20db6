-- Blocked rows per day and type: operations, senders and amount.
WITH b AS (SELECT DISTINCT * FROM transfers WHERE status = 'blocked' AND transaction_dt IS NOT NULL)
SELECT CAST(transaction_dt AS DATE) AS day, transaction_type,
       count(DISTINCT operation_id) AS n_operations, count(DISTINCT account_number_from) AS n_senders,
       CAST(sum(amount) AS BIGINT) AS amount_minor
FROM b GROUP BY 1, 2
