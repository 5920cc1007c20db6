-- Completed rows per day, type and currency, converted into 420.
WITH d AS (SELECT DISTINCT * FROM transfers WHERE status = 'done' AND transaction_dt IS NOT NULL),
q AS (
  SELECT CAST(date_update AS DATE) AS day, currency_code, currency_code_div AS rate,
         row_number() OVER (PARTITION BY CAST(date_update AS DATE), currency_code
                            ORDER BY date_update DESC, currency_code_div DESC) AS rn
  FROM currencies
  WHERE currency_code_with = 420 AND currency_code_div IS NOT NULL AND date_update IS NOT NULL
),
r AS (SELECT day, currency_code, rate FROM q WHERE rn = 1)
SELECT CAST(d.transaction_dt AS DATE) AS day, d.transaction_type, d.currency_code,
       count(DISTINCT d.operation_id) AS n_operations,
       CAST(round(sum(d.amount * coalesce(r.rate, CAST(1 AS DECIMAL(5,3)))), 2) AS DECIMAL(38,2)) AS amount_converted
FROM d LEFT JOIN r ON r.day = CAST(d.transaction_dt AS DATE) AND r.currency_code = d.currency_code
GROUP BY 1, 2, 3
