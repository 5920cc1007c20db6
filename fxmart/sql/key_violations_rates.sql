-- Rate keys with a null part or several distinct rows, and pair-days with two or more distinct rates.
WITH d AS (SELECT DISTINCT * FROM currencies)
SELECT currency_code, currency_code_with, CAST(date_update AS DATE) AS day, date_update,
       CASE WHEN currency_code IS NULL OR currency_code_with IS NULL OR date_update IS NULL THEN 'null_key' ELSE 'duplicate' END AS kind,
       count(*) AS n_rows
FROM d
GROUP BY currency_code, currency_code_with, date_update
HAVING count(*) >= 2 OR currency_code IS NULL OR currency_code_with IS NULL OR date_update IS NULL
UNION ALL
SELECT currency_code, currency_code_with, CAST(date_update AS DATE) AS day, CAST(NULL AS TIMESTAMP) AS date_update,
       'rates_per_day' AS kind, count(*) AS n_rows
FROM d
WHERE currency_code_div IS NOT NULL
GROUP BY currency_code, currency_code_with, CAST(date_update AS DATE)
HAVING count(DISTINCT currency_code_div) >= 2
