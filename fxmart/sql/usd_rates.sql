-- Rate into currency 420 per day and currency: latest quote of the day, ties the largest.
WITH c AS (
  SELECT DISTINCT * FROM currencies
  WHERE currency_code_with = 420 AND currency_code_div IS NOT NULL AND date_update IS NOT NULL
),
q AS (
  SELECT CAST(date_update AS DATE) AS day, currency_code, currency_code_div AS rate,
         row_number() OVER (PARTITION BY CAST(date_update AS DATE), currency_code
                            ORDER BY date_update DESC, currency_code_div DESC) AS rn,
         count(DISTINCT currency_code_div) OVER (PARTITION BY CAST(date_update AS DATE), currency_code) AS n_quotes
  FROM c
)
SELECT day, currency_code, rate, CAST(n_quotes AS BIGINT) AS n_quotes FROM q WHERE rn = 1
