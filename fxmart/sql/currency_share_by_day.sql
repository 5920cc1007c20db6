-- Each mart row's share of its day's total over all currencies.
WITH t AS (SELECT DISTINCT * FROM transfers),
e AS (SELECT * FROM t WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
    AND transaction_type IN ('c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming', 'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing')
    AND transaction_dt IS NOT NULL),
q AS (
  SELECT CAST(date_update AS DATE) AS day, currency_code, currency_code_div AS rate,
         row_number() OVER (PARTITION BY CAST(date_update AS DATE), currency_code
                            ORDER BY date_update DESC, currency_code_div DESC) AS rn
  FROM currencies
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
gm AS (
  SELECT CAST(day AS TIMESTAMP) AS date_update, currency_code AS currency_from,
         CAST(round(total, 2) AS DECIMAL(16,2)) AS amount_total, CAST(c AS BIGINT) AS cnt_transactions
  FROM g
),
s AS (SELECT *, sum(amount_total) OVER (PARTITION BY date_update) AS day_total FROM gm)
SELECT date_update, currency_from, amount_total,
       CASE WHEN day_total <> 0 THEN CAST(amount_total AS DOUBLE) / CAST(day_total AS DOUBLE) END AS share
FROM s
