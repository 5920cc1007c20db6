-- Each distinct source time, its half-up whole second and whether the date changes.
WITH d AS (SELECT DISTINCT transaction_dt FROM transfers WHERE transaction_dt IS NOT NULL)
SELECT transaction_dt, make_timestamp(((epoch_us(transaction_dt) + 500000) // 1000000) * 1000000) AS rounded,
       CAST(make_timestamp(((epoch_us(transaction_dt) + 500000) // 1000000) * 1000000) AS DATE) <> CAST(transaction_dt AS DATE) AS day_changed
FROM d
