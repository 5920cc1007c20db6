-- Currency-days within the rates' span without a usable rate into 420, with the length of their run.
WITH span AS (SELECT min(CAST(date_update AS DATE)) AS lo, max(CAST(date_update AS DATE)) AS hi FROM currencies),
cur AS (SELECT DISTINCT currency_code FROM currencies WHERE currency_code IS NOT NULL AND currency_code <> 420),
days AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM span),
q AS (SELECT DISTINCT currency_code, CAST(date_update AS DATE) AS day FROM currencies
      WHERE currency_code_with = 420 AND currency_code_div IS NOT NULL),
g AS (SELECT c.currency_code, d.day FROM cur c CROSS JOIN days d
      WHERE NOT EXISTS (SELECT 1 FROM q WHERE q.currency_code = c.currency_code AND q.day = d.day)),
n AS (SELECT day, currency_code,
             day - CAST(row_number() OVER (PARTITION BY currency_code ORDER BY day) AS INTEGER) AS grp FROM g)
SELECT day, currency_code, CAST(count(*) OVER (PARTITION BY currency_code, grp) AS INTEGER) AS run_length FROM n
