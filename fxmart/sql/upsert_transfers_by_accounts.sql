-- Staging after merging July 2023's prepared transfers on operation, both accounts and time.
WITH
src AS (SELECT DISTINCT * FROM transfers
        WHERE transaction_dt >= TIMESTAMP '2023-07-01 00:00:00' AND transaction_dt < TIMESTAMP '2023-08-01 00:00:00'),
b AS (SELECT *, make_timestamp(((epoch_us(transaction_dt) + 500000) // 1000000) * 1000000) AS rdt, DATE '2023-07-01' AS load_day FROM src),
v AS (SELECT * FROM b
      WHERE operation_id IS NOT NULL AND status IS NOT NULL
        AND length(operation_id) <= 60 AND (length(country) > 30) IS NOT TRUE
        AND length(status) <= 30 AND (length(transaction_type) > 30) IS NOT TRUE),
m AS (SELECT *, max(transaction_dt) OVER (PARTITION BY load_day, operation_id, rdt, status) AS mx FROM v),
w AS (SELECT *, count(*) OVER (PARTITION BY load_day, operation_id, rdt, status) AS n FROM m WHERE transaction_dt = mx),
kk AS (SELECT *, max(load_day) OVER (PARTITION BY operation_id, rdt, status) AS last_load FROM w WHERE n = 1),
k AS (SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type,
             amount, rdt AS transaction_dt FROM kk WHERE load_day = last_load)
, u AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY operation_id, account_number_from, account_number_to, transaction_dt) AS c FROM k) WHERE c = 1),
upd AS (
  SELECT s.operation_id, s.account_number_from, s.account_number_to,
         CASE WHEN u.operation_id IS NULL THEN s.currency_code ELSE u.currency_code END AS currency_code,
         CASE WHEN u.operation_id IS NULL THEN s.country ELSE u.country END AS country,
         CASE WHEN u.operation_id IS NULL THEN s.status ELSE u.status END AS status,
         CASE WHEN u.operation_id IS NULL THEN s.transaction_type ELSE u.transaction_type END AS transaction_type,
         CASE WHEN u.operation_id IS NULL THEN s.amount ELSE u.amount END AS amount,
         s.transaction_dt
  FROM staged_transfers s LEFT JOIN u
    ON u.operation_id = s.operation_id AND u.account_number_from = s.account_number_from
   AND u.account_number_to = s.account_number_to AND u.transaction_dt = s.transaction_dt
)
SELECT * FROM upd
UNION ALL
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type, amount, transaction_dt
FROM u WHERE NOT EXISTS (SELECT 1 FROM staged_transfers s
  WHERE u.operation_id = s.operation_id AND u.account_number_from = s.account_number_from
    AND u.account_number_to = s.account_number_to AND u.transaction_dt = s.transaction_dt)
