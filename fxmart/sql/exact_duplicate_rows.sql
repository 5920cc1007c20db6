-- Transfers contents that occur two or more times.
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type, amount,
       transaction_dt, count(*) AS n_copies
FROM transfers
GROUP BY ALL
HAVING count(*) >= 2
