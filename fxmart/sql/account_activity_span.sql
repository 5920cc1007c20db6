-- Per sending account over eligible rows: first and last time, operations, active days, currencies.
WITH e AS (SELECT DISTINCT * FROM transfers WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
    AND transaction_type IN ('c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming', 'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing')
    AND transaction_dt IS NOT NULL)
SELECT account_number_from, min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt,
       count(DISTINCT operation_id) AS n_operations, count(DISTINCT CAST(transaction_dt AS DATE)) AS active_days,
       count(DISTINCT currency_code) AS currencies
FROM e GROUP BY 1
