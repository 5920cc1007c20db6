-- Row counts of loading the source transfers of 2023-07-20 into staging.
WITH
src AS (SELECT DISTINCT * FROM transfers
        WHERE transaction_dt >= TIMESTAMP '2023-07-20 00:00:00' AND transaction_dt < TIMESTAMP '2023-07-21 00:00:00'),
b AS (SELECT *, make_timestamp(((epoch_us(transaction_dt) + 500000) // 1000000) * 1000000) AS rdt, DATE '2023-07-20' AS load_day FROM src),
v AS (SELECT * FROM b
      WHERE operation_id IS NOT NULL AND status IS NOT NULL
        AND length(operation_id) <= 60 AND (length(country) > 30) IS NOT TRUE
        AND length(status) <= 30 AND (length(transaction_type) > 30) IS NOT TRUE),
m AS (SELECT *, max(transaction_dt) OVER (PARTITION BY load_day, operation_id, rdt, status) AS mx FROM v),
w AS (SELECT *, count(*) OVER (PARTITION BY load_day, operation_id, rdt, status) AS n FROM m WHERE transaction_dt = mx),
kk AS (SELECT *, max(load_day) OVER (PARTITION BY operation_id, rdt, status) AS last_load FROM w WHERE n = 1),
k AS (SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type,
             amount, rdt AS transaction_dt FROM kk WHERE load_day = last_load)
, raw AS (SELECT count(*) AS n FROM transfers
          WHERE transaction_dt >= TIMESTAMP '2023-07-20 00:00:00' AND transaction_dt < TIMESTAMP '2023-07-21 00:00:00'),
rej AS (SELECT (SELECT count(*) FROM b) - (SELECT count(*) FROM v) + (SELECT count(*) FROM w WHERE n > 1) AS n),
upd AS (SELECT count(*) AS n FROM k WHERE EXISTS (SELECT 1 FROM staged_transfers s
          WHERE s.operation_id = k.operation_id AND s.transaction_dt = k.transaction_dt AND s.status = k.status))
SELECT (SELECT count(*) FROM staged_transfers) AS rows_before,
       (SELECT n FROM raw) AS source_rows,
       (SELECT count(*) FROM src) AS distinct_rows,
       (SELECT n FROM rej) AS rejected_rows,
       (SELECT count(*) FROM src) - (SELECT n FROM rej) - (SELECT count(*) FROM k) AS superseded_rows,
       (SELECT n FROM upd) AS updated_rows,
       (SELECT count(*) FROM k) - (SELECT n FROM upd) AS inserted_rows,
       (SELECT count(*) FROM staged_transfers) + (SELECT count(*) FROM k) - (SELECT n FROM upd) AS rows_after
