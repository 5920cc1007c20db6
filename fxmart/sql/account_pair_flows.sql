-- Per sender, receiver and currency over eligible rows: operations, amount, first and last time.
WITH e AS (SELECT DISTINCT * FROM transfers WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
    AND transaction_type IN ('c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming', 'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing')
    AND transaction_dt IS NOT NULL)
SELECT account_number_from, account_number_to, currency_code, count(DISTINCT operation_id) AS n_operations,
       CAST(sum(amount) AS BIGINT) AS amount_minor, min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt
FROM e GROUP BY 1, 2, 3
