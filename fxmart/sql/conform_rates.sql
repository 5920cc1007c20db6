-- Source rates with date_update rounded half up to whole seconds, plus the day.
SELECT make_timestamp(((epoch_us(date_update) + 500000) // 1000000) * 1000000) AS date_update, currency_code, currency_code_with, currency_code_div,
       CAST(make_timestamp(((epoch_us(date_update) + 500000) // 1000000) * 1000000) AS DATE) AS day
FROM currencies
