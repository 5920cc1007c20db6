-- Ten largest senders by converted volume per month and currency.
WITH e AS (SELECT DISTINCT * FROM transfers WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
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
j AS (SELECT e.*, coalesce(r.rate, CAST(1 AS DECIMAL(5,3))) AS rate
      FROM e LEFT JOIN r ON r.day = CAST(e.transaction_dt AS DATE) AND r.currency_code = e.currency_code),
a AS (SELECT CAST(date_trunc('month', transaction_dt) AS DATE) AS month, currency_code, account_number_from,
             CAST(sum(amount * rate) AS DECIMAL(38,3)) AS volume, count(DISTINCT operation_id) AS n_operations
      FROM j WHERE currency_code IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY month, currency_code
                                   ORDER BY volume DESC NULLS LAST, account_number_from ASC) AS rank FROM a)
SELECT month, currency_code, CAST(rank AS INTEGER) AS rank, account_number_from, volume, n_operations
FROM k WHERE rank <= 10
