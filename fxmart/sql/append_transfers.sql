-- Staging after appending the prepared transfers of 2024-03-15 (no stored key clashes).
WITH
src AS (SELECT DISTINCT * FROM transfers
        WHERE transaction_dt >= TIMESTAMP '2024-03-15 00:00:00' AND transaction_dt < TIMESTAMP '2024-03-16 00:00:00'),
b AS (SELECT *, make_timestamp(((epoch_us(transaction_dt) + 500000) // 1000000) * 1000000) AS rdt, DATE '2024-03-15' AS load_day FROM src),
v AS (SELECT * FROM b
      WHERE operation_id IS NOT NULL AND status IS NOT NULL
        AND length(operation_id) <= 60 AND (length(country) > 30) IS NOT TRUE
        AND length(status) <= 30 AND (length(transaction_type) > 30) IS NOT TRUE),
m AS (SELECT *, max(transaction_dt) OVER (PARTITION BY load_day, operation_id, rdt, status) AS mx FROM v),
w AS (SELECT *, count(*) OVER (PARTITION BY load_day, operation_id, rdt, status) AS n FROM m WHERE transaction_dt = mx),
kk AS (SELECT *, max(load_day) OVER (PARTITION BY operation_id, rdt, status) AS last_load FROM w WHERE n = 1),
k AS (SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type,
             amount, rdt AS transaction_dt FROM kk WHERE load_day = last_load)
SELECT * FROM staged_transfers UNION ALL SELECT * FROM k
