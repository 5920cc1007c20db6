-- Source transfers typed as staging, times rounded half up to whole seconds, plus the day.
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type, amount,
       make_timestamp(((epoch_us(transaction_dt) + 500000) // 1000000) * 1000000) AS transaction_dt,
       CAST(make_timestamp(((epoch_us(transaction_dt) + 500000) // 1000000) * 1000000) AS DATE) AS day
FROM transfers
