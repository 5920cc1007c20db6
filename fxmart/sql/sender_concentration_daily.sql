-- Per day and currency over distinct eligible rows: senders, the largest sender by gross converted volume and its share.
WITH e AS (
  SELECT DISTINCT * FROM transfers
  WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
    AND transaction_type IN ('c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming', 'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing')
    AND transaction_dt IS NOT NULL
),
q AS (
  SELECT CAST(date_update AS DATE) AS day, currency_code, currency_code_div AS rate,
         row_number() OVER (PARTITION BY CAST(date_update AS DATE), currency_code
                            ORDER BY date_update DESC, currency_code_div DESC) AS rn
  FROM currencies
  WHERE currency_code_with = 420 AND currency_code_div IS NOT NULL AND date_update IS NOT NULL
),
r AS (SELECT day, currency_code, rate FROM q WHERE rn = 1),
j AS (SELECT CAST(e.transaction_dt AS DATE) AS day, e.currency_code, e.account_number_from,
             abs(e.amount * coalesce(r.rate, CAST(1 AS DECIMAL(5,3)))) AS v
      FROM e LEFT JOIN r ON r.day = CAST(e.transaction_dt AS DATE) AND r.currency_code = e.currency_code),
s AS (SELECT day, currency_code, account_number_from, sum(v) AS volume FROM j GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY day, currency_code
                                   ORDER BY coalesce(volume, 0) DESC, account_number_from ASC) AS rn,
             count(*) OVER (PARTITION BY day, currency_code) AS n,
             sum(volume) OVER (PARTITION BY day, currency_code) AS total
      FROM s)
SELECT day, currency_code, n AS n_senders, account_number_from AS top_sender,
       CAST(volume AS DECIMAL(38,3)) AS top_volume, CAST(total AS DECIMAL(38,3)) AS total_volume,
       CASE WHEN total <> 0 THEN CAST(volume AS DOUBLE) / CAST(total AS DOUBLE) END AS top_share
FROM k WHERE rn = 1
