-- Source rate rows breaking a staging constraint, one row per values and reason.
WITH x AS (
  SELECT date_update, currency_code, currency_code_with, 'null_code' AS reason FROM currencies
    WHERE currency_code IS NULL OR currency_code_with IS NULL
  UNION ALL SELECT date_update, currency_code, currency_code_with, 'null_rate' FROM currencies WHERE currency_code_div IS NULL
  UNION ALL SELECT date_update, currency_code, currency_code_with, 'rate_not_positive' FROM currencies WHERE currency_code_div <= 0
  UNION ALL SELECT date_update, currency_code, currency_code_with, 'self_pair' FROM currencies WHERE currency_code = currency_code_with
)
SELECT date_update, currency_code, currency_code_with, reason, count(*) AS n_rows
FROM x GROUP BY date_update, currency_code, currency_code_with, reason
