-- Staging rates after loading the source rates of 2023-12-20.
WITH
rsrc AS (SELECT DISTINCT * FROM currencies
         WHERE date_update >= TIMESTAMP '2023-12-20 00:00:00' AND date_update < TIMESTAMP '2023-12-21 00:00:00'),
rb AS (SELECT *, make_timestamp(((epoch_us(date_update) + 500000) // 1000000) * 1000000) AS rdt, DATE '2023-12-20' AS load_day FROM rsrc),
rv AS (SELECT * FROM rb
       WHERE currency_code IS NOT NULL AND currency_code_with IS NOT NULL AND currency_code_div IS NOT NULL
         AND currency_code_div > 0 AND currency_code <> currency_code_with),
rm AS (SELECT *, min(currency_code_div) OVER (PARTITION BY load_day, currency_code, currency_code_with, rdt) AS lo,
                 max(currency_code_div) OVER (PARTITION BY load_day, currency_code, currency_code_with, rdt) AS hi
       FROM rv),
rw AS (SELECT DISTINCT load_day, rdt, currency_code, currency_code_with, currency_code_div FROM rm WHERE lo = hi),
rkk AS (SELECT *, max(load_day) OVER (PARTITION BY currency_code, currency_code_with, rdt) AS last_load FROM rw),
rk AS (SELECT rdt AS date_update, currency_code, currency_code_with, currency_code_div FROM rkk WHERE load_day = last_load)
SELECT * FROM staged_rates s
WHERE NOT EXISTS (SELECT 1 FROM rk WHERE rk.currency_code = s.currency_code AND rk.currency_code_with = s.currency_code_with
                  AND rk.date_update = s.date_update)
UNION ALL
SELECT * FROM rk
