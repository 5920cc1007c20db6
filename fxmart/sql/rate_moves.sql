-- Per currency and quoted day: the chosen rate into 420, the previous quoted day's rate and the change.
WITH q AS (
  SELECT CAST(date_update AS DATE) AS day, currency_code, currency_code_div AS rate,
         row_number() OVER (PARTITION BY CAST(date_update AS DATE), currency_code
                            ORDER BY date_update DESC, currency_code_div DESC) AS rn
  FROM currencies
  WHERE currency_code_with = 420 AND currency_code_div IS NOT NULL AND date_update IS NOT NULL
),
r AS (SELECT day, currency_code, rate FROM q WHERE rn = 1),
m AS (SELECT *, lag(day) OVER (PARTITION BY currency_code ORDER BY day) AS prev_day,
                lag(rate) OVER (PARTITION BY currency_code ORDER BY day) AS prev_rate FROM r)
SELECT day, currency_code, rate, prev_day, prev_rate,
       CAST(rate - prev_rate AS DECIMAL(6,3)) AS change,
       CASE WHEN prev_rate <> 0 THEN CAST(CAST(rate - prev_rate AS DECIMAL(6,3)) AS DOUBLE) / CAST(prev_rate AS DOUBLE) END AS relative_change
FROM m
