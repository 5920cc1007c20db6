-- Eligible rows per day and currency without a rate into 420.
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
r AS (SELECT day, currency_code, rate FROM q WHERE rn = 1)
SELECT CAST(e.transaction_dt AS DATE) AS day, e.currency_code, count(*) AS n_rows,
       count(DISTINCT e.operation_id) AS n_operations, CAST(sum(e.amount) AS BIGINT) AS amount_minor
FROM e LEFT JOIN r ON r.day = CAST(e.transaction_dt AS DATE) AND r.currency_code = e.currency_code
WHERE r.rate IS NULL
GROUP BY 1, 2
