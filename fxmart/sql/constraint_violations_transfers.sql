-- Source transfer rows breaking a staging constraint, one row per values and reason.
WITH x AS (
  SELECT operation_id, status, transaction_dt, 'id_too_long' AS reason FROM transfers WHERE length(operation_id) > 60
  UNION ALL SELECT operation_id, status, transaction_dt, 'country_too_long' FROM transfers WHERE length(country) > 30
  UNION ALL SELECT operation_id, status, transaction_dt, 'status_too_long' FROM transfers WHERE length(status) > 30
  UNION ALL SELECT operation_id, status, transaction_dt, 'type_too_long' FROM transfers WHERE length(transaction_type) > 30
  UNION ALL SELECT operation_id, status, transaction_dt, 'null_status' FROM transfers WHERE status IS NULL
  UNION ALL SELECT operation_id, status, transaction_dt, 'null_time' FROM transfers WHERE transaction_dt IS NULL
)
SELECT operation_id, status, transaction_dt, reason, count(*) AS n_rows
FROM x GROUP BY operation_id, status, transaction_dt, reason
