-- One row per operation: each detail's latest known value, the first time of every status, distinct chargeback times.
SELECT operation_id,
       (max({'t': transaction_dt, 'v': account_number_from}) FILTER (account_number_from IS NOT NULL)).v AS account_number_from,
       (max({'t': transaction_dt, 'v': account_number_to}) FILTER (account_number_to IS NOT NULL)).v AS account_number_to,
       (max({'t': transaction_dt, 'v': currency_code}) FILTER (currency_code IS NOT NULL)).v AS currency_code,
       (max({'t': transaction_dt, 'v': country}) FILTER (country IS NOT NULL)).v AS country,
       (max({'t': transaction_dt, 'v': transaction_type}) FILTER (transaction_type IS NOT NULL)).v AS transaction_type,
       (max({'t': transaction_dt, 'v': amount}) FILTER (amount IS NOT NULL)).v AS amount,
       min(transaction_dt) FILTER (status = 'queued') AS queued_at,
       min(transaction_dt) FILTER (status = 'in_progress') AS in_progress_at,
       min(transaction_dt) FILTER (status = 'blocked') AS blocked_at,
       min(transaction_dt) FILTER (status = 'done') AS done_at,
       min(transaction_dt) FILTER (status = 'chargeback') AS chargeback_at,
       count(DISTINCT transaction_dt) FILTER (status = 'chargeback') AS n_chargebacks
FROM transfers WHERE transaction_dt IS NOT NULL AND status IS NOT NULL
GROUP BY operation_id
