-- The daily run of 2023-07-21: its ingests cannot touch 2023-07-20, so the mart equals refreshing that day.
WITH
me AS (SELECT DISTINCT * FROM staged_transfers WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
    AND transaction_type IN ('c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming', 'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing')
    AND transaction_dt IS NOT NULL
         AND transaction_dt >= TIMESTAMP '2023-07-20 00:00:00' AND transaction_dt < TIMESTAMP '2023-07-21 00:00:00'),
mq AS (
  SELECT CAST(date_update AS DATE) AS day, currency_code, currency_code_div AS rate,
         row_number() OVER (PARTITION BY CAST(date_update AS DATE), currency_code
                            ORDER BY date_update DESC, currency_code_div DESC) AS rn
  FROM staged_rates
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
SELECT * FROM mart_metrics WHERE CAST(date_update AS DATE) <> DATE '2023-07-20'
UNION ALL SELECT * FROM new_rows
