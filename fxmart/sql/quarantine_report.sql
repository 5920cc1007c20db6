-- Rows that each daily load would quarantine, per source table, load day and first reason.
WITH
t AS (SELECT *, transaction_dt::DATE AS load_day, make_timestamp(((epoch_us(transaction_dt) + 500000) // 1000000) * 1000000) AS rdt,
             CASE WHEN operation_id IS NULL THEN 'null_operation_id' WHEN status IS NULL THEN 'null_status'
                  WHEN length(operation_id) > 60 THEN 'id_too_long' WHEN length(country) > 30 THEN 'country_too_long'
                  WHEN length(status) > 30 THEN 'status_too_long' WHEN length(transaction_type) > 30 THEN 'type_too_long' END AS reason
      FROM (SELECT DISTINCT * FROM transfers WHERE transaction_dt IS NOT NULL)),
tm AS (SELECT *, max(transaction_dt) OVER (PARTITION BY load_day, operation_id, rdt, status) AS latest FROM t WHERE reason IS NULL),
tc AS (SELECT load_day, count(*) OVER (PARTITION BY load_day, operation_id, rdt, status) AS n FROM tm WHERE transaction_dt = latest),
r AS (SELECT *, date_update::DATE AS load_day, make_timestamp(((epoch_us(date_update) + 500000) // 1000000) * 1000000) AS rdt,
             CASE WHEN currency_code IS NULL OR currency_code_with IS NULL THEN 'null_code' WHEN currency_code_div IS NULL THEN 'null_rate'
                  WHEN currency_code_div <= 0 THEN 'rate_not_positive' WHEN currency_code = currency_code_with THEN 'same_currency' END AS reason
      FROM (SELECT DISTINCT * FROM currencies WHERE date_update IS NOT NULL)),
rc AS (SELECT load_day, min(currency_code_div) OVER k <> max(currency_code_div) OVER k AS differ FROM r WHERE reason IS NULL
       WINDOW k AS (PARTITION BY load_day, currency_code, currency_code_with, rdt)),
bad AS (SELECT 'transfers' AS source_table, load_day, reason FROM t WHERE reason IS NOT NULL
        UNION ALL SELECT 'transfers', load_day, 'conflict' FROM tc WHERE n > 1
        UNION ALL SELECT 'currencies', load_day, reason FROM r WHERE reason IS NOT NULL
        UNION ALL SELECT 'currencies', load_day, 'conflict' FROM rc WHERE differ)
SELECT source_table, load_day, reason, count(*) AS n_rows FROM bad GROUP BY ALL
