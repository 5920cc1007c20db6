-- Backfill of July 2023: day-by-day loads of rates and transfers, then every July mart day rebuilt.
WITH
src AS (SELECT DISTINCT * FROM transfers
        WHERE transaction_dt >= TIMESTAMP '2023-07-01 00:00:00' AND transaction_dt < TIMESTAMP '2023-08-01 00:00:00'),
b AS (SELECT *, make_timestamp(((epoch_us(transaction_dt) + 500000) // 1000000) * 1000000) AS rdt, CAST(transaction_dt AS DATE) AS load_day FROM src),
v AS (SELECT * FROM b
      WHERE operation_id IS NOT NULL AND status IS NOT NULL
        AND length(operation_id) <= 60 AND (length(country) > 30) IS NOT TRUE
        AND length(status) <= 30 AND (length(transaction_type) > 30) IS NOT TRUE),
m AS (SELECT *, max(transaction_dt) OVER (PARTITION BY load_day, operation_id, rdt, status) AS mx FROM v),
w AS (SELECT *, count(*) OVER (PARTITION BY load_day, operation_id, rdt, status) AS n FROM m WHERE transaction_dt = mx),
kk AS (SELECT *, max(load_day) OVER (PARTITION BY operation_id, rdt, status) AS last_load FROM w WHERE n = 1),
k AS (SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type,
             amount, rdt AS transaction_dt FROM kk WHERE load_day = last_load)
, st AS (SELECT * FROM staged_transfers s
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.operation_id = s.operation_id AND k.transaction_dt = s.transaction_dt AND k.status = s.status)
UNION ALL
SELECT * FROM k),
rsrc AS (SELECT DISTINCT * FROM currencies
         WHERE date_update >= TIMESTAMP '2023-07-01 00:00:00' AND date_update < TIMESTAMP '2023-08-01 00:00:00'),
rb AS (SELECT *, make_timestamp(((epoch_us(date_update) + 500000) // 1000000) * 1000000) AS rdt, CAST(date_update AS DATE) AS load_day FROM rsrc),
rv AS (SELECT * FROM rb
       WHERE currency_code IS NOT NULL AND currency_code_with IS NOT NULL AND currency_code_div IS NOT NULL
         AND currency_code_div > 0 AND currency_code <> currency_code_with),
rm AS (SELECT *, min(currency_code_div) OVER (PARTITION BY load_day, currency_code, currency_code_with, rdt) AS lo,
                 max(currency_code_div) OVER (PARTITION BY load_day, currency_code, currency_code_with, rdt) AS hi
       FROM rv),
rw AS (SELECT DISTINCT load_day, rdt, currency_code, currency_code_with, currency_code_div FROM rm WHERE lo = hi),
rkk AS (SELECT *, max(load_day) OVER (PARTITION BY currency_code, currency_code_with, rdt) AS last_load FROM rw),
rk AS (SELECT rdt AS date_update, currency_code, currency_code_with, currency_code_div FROM rkk WHERE load_day = last_load)
, sr AS (SELECT * FROM staged_rates s
WHERE NOT EXISTS (SELECT 1 FROM rk WHERE rk.currency_code = s.currency_code AND rk.currency_code_with = s.currency_code_with
                  AND rk.date_update = s.date_update)
UNION ALL
SELECT * FROM rk),
me AS (SELECT DISTINCT * FROM st WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
    AND transaction_type IN ('c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming', 'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing')
    AND transaction_dt IS NOT NULL
         AND transaction_dt >= TIMESTAMP '2023-07-01 00:00:00' AND transaction_dt < TIMESTAMP '2023-08-01 00:00:00'),
mq AS (
  SELECT CAST(date_update AS DATE) AS day, currency_code, currency_code_div AS rate,
         row_number() OVER (PARTITION BY CAST(date_update AS DATE), currency_code
                            ORDER BY date_update DESC, currency_code_div DESC) AS rn
  FROM sr
  WHERE currency_code_with = 420 AND currency_code_div IS NOT NULL AND date_update IS NOT NULL
),
mr AS (SELECT day, currency_code, rate FROM mq WHERE rn = 1),
mj AS (SELECT me.*, CAST(me.transaction_dt AS DATE) AS day, coalesce(mr.rate, CAST(1 AS DECIMAL(5,3))) AS rate
       FROM me LEFT JOIN mr ON mr.day = CAST(me.transaction_dt AS DATE) AND mr.currency_code = me.currency_code),
mg AS (SELECT day, currency_code, sum(amount * rate) AS total,
              count(DISTINCT operation_id) AS c, count(DISTINCT account_number_from) AS a
       FROM mj GROUP BY day, currency_code),
new_rows AS (
  SELECT CAST(day AS TIMESTAMP) AS date_update, currency_code AS currency_from,
         CAST(round(total, 2) AS DECIMAL(16,2)) AS amount_total, CAST(c AS INTEGER) AS cnt_transactions,
         CAST(CAST((200 * c + a) // (2 * a) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(16,2)) AS avg_transactions_per_account,
         CAST(a AS INTEGER) AS cnt_accounts_make_transactions
  FROM mg WHERE currency_code IS NOT NULL AND total IS NOT NULL
)
SELECT * FROM mart_metrics WHERE CAST(date_update AS DATE) NOT BETWEEN DATE '2023-07-01' AND DATE '2023-07-31'
UNION ALL SELECT * FROM new_rows
