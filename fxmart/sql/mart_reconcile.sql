-- Stored mart keys that differ from the mart recomputed over staging, or exist on one side only.
WITH t AS (SELECT DISTINCT * FROM staged_transfers),
e AS (SELECT * FROM t WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
    AND transaction_type IN ('c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming', 'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing')
    AND transaction_dt IS NOT NULL),
q AS (
  SELECT CAST(date_update AS DATE) AS day, currency_code, currency_code_div AS rate,
         row_number() OVER (PARTITION BY CAST(date_update AS DATE), currency_code
                            ORDER BY date_update DESC, currency_code_div DESC) AS rn
  FROM staged_rates
  WHERE currency_code_with = 420 AND currency_code_div IS NOT NULL AND date_update IS NOT NULL
),
r AS (SELECT day, currency_code, rate FROM q WHERE rn = 1),
j AS (
  SELECT e.*, CAST(e.transaction_dt AS DATE) AS day, coalesce(r.rate, CAST(1 AS DECIMAL(5,3))) AS rate
  FROM e LEFT JOIN r ON r.day = CAST(e.transaction_dt AS DATE) AND r.currency_code = e.currency_code
),
g AS (
  SELECT day, currency_code, sum(amount * rate) AS total,
         count(DISTINCT operation_id) AS c, count(DISTINCT account_number_from) AS a
  FROM j GROUP BY day, currency_code
),
rc AS (
  SELECT CAST(day AS TIMESTAMP) AS date_update, currency_code AS currency_from,
         CAST(round(total, 2) AS DECIMAL(16,2)) AS amount_total, CAST(c AS BIGINT) AS cnt_transactions,
         CAST(CAST((200 * c + a) // (2 * a) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(16,2)) AS avg_tx,
         CAST(a AS BIGINT) AS n_acc
  FROM g
)
SELECT coalesce(s.date_update, rc.date_update) AS date_update, coalesce(s.currency_from, rc.currency_from) AS currency_from,
       CASE WHEN rc.date_update IS NULL THEN 'stored_only' WHEN s.date_update IS NULL THEN 'recomputed_only'
            ELSE 'different' END AS status,
       s.amount_total AS stored_amount_total, rc.amount_total AS recomputed_amount_total,
       CAST(s.cnt_transactions AS BIGINT) AS stored_cnt_transactions, rc.cnt_transactions AS recomputed_cnt_transactions
FROM mart_metrics s FULL OUTER JOIN rc
  ON s.date_update IS NOT DISTINCT FROM rc.date_update AND s.currency_from IS NOT DISTINCT FROM rc.currency_from
WHERE rc.date_update IS NULL OR s.date_update IS NULL
   OR s.amount_total IS DISTINCT FROM rc.amount_total
   OR CAST(s.cnt_transactions AS BIGINT) IS DISTINCT FROM rc.cnt_transactions
   OR s.avg_transactions_per_account IS DISTINCT FROM rc.avg_tx
   OR CAST(s.cnt_accounts_make_transactions AS BIGINT) IS DISTINCT FROM rc.n_acc
