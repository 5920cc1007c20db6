-- Operations with chargeback rows: how many distinct rows and the first and last time.
SELECT operation_id, count(*) AS n_chargebacks,
       min(transaction_dt) AS first_chargeback_dt, max(transaction_dt) AS last_chargeback_dt
FROM (SELECT DISTINCT * FROM transfers WHERE status = 'chargeback')
GROUP BY operation_id
