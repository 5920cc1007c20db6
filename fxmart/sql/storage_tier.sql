-- Age tier of every staged day as of 2024-09-30: year after two calendar years, month after three months.
WITH d AS (SELECT DISTINCT CAST(transaction_dt AS DATE) AS day FROM staged_transfers WHERE transaction_dt IS NOT NULL)
SELECT day,
       CASE WHEN 2024 - year(day) >= 2 THEN make_date(year(day), 1, 1)
            WHEN (12 * 2024 + 9) - (12 * year(day) + month(day)) >= 3 THEN make_date(year(day), month(day), 1)
            ELSE day END AS tier,
       CASE WHEN 2024 - year(day) >= 2 THEN 'year'
            WHEN (12 * 2024 + 9) - (12 * year(day) + month(day)) >= 3 THEN 'month'
            ELSE 'day' END AS grain
FROM d
