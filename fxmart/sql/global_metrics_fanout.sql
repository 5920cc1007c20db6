-- Daily mart where each eligible row's converted amount counts once per distinct chargeback row of its operation.
WITH t AS (SELECT DISTINCT * FROM transfers),
e AS (
  SELECT * FROM t
  WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
    AND transaction_type IN ('c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming', 'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing')
    AND transaction_dt IS NOT NULL
),
k AS (SELECT operation_id, count(*) AS k FROM t WHERE status = 'chargeback' GROUP BY operation_id),
q AS (
  SELECT CAST(date_update AS DATE) AS day, currency_code, currency_code_div AS rate,
         row_number() OVER (PARTITION BY CAST(date_update AS DATE), currency_code
                            ORDER BY date_update DESC, currency_code_div DESC) AS rn
  FROM currencies
  WHERE currency_code_with = 420 AND currency_code_div IS NOT NULL AND date_update IS NOT NULL
),
r AS (SELECT day, currency_code, rate FROM q WHERE rn = 1),
j AS (
  SELECT e.*, CAST(e.transaction_dt AS DATE) AS day, coalesce(r.rate, CAST(1 AS DECIMAL(5,3))) AS rate,
         greatest(coalesce(k.k, 0), 1) AS w
  FROM e
  LEFT JOIN r ON r.day = CAST(e.transaction_dt AS DATE) AND r.currency_code = e.currency_code
  LEFT JOIN k ON k.operation_id = e.operation_id
),
g AS (
  SELECT day, currency_code, sum(amount * w * rate) AS total,
         count(DISTINCT operation_id) AS c, count(DISTINCT account_number_from) AS a
  FROM j GROUP BY day, currency_code
)
SELECT CAST(day AS TIMESTAMP) AS date_update,
       currency_code AS currency_from,
       CAST(round(total, 2) AS DECIMAL(16,2)) AS amount_total,
       CAST(c AS BIGINT) AS cnt_transactions,
       CAST(CAST((200 * c + a) // (2 * a) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(16,2)) AS avg_transactions_per_account,
       CAST(a AS BIGINT) AS cnt_accounts_make_transactions
FROM g
