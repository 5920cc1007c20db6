-- Staging after loading the good rows of all landed transaction files as one batch.
WITH
tl AS (SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS cl
       FROM landed_lines WHERE file_name LIKE 'transactions/%' AND line_no > 1),
tf AS (SELECT file_name, line_no, line, list_transform(regexp_extract_all(',' || cl, ',( *"(?:[^"]|"")*" *|[^,]*)', 1),
                        lambda x: nullif(trim(CASE WHEN regexp_full_match(trim(x), '".*"')
                                              THEN replace(substr(trim(x), 2, length(trim(x)) - 2), '""', '"')
                                              ELSE trim(x) END), '')) AS v FROM tl WHERE trim(cl) <> ''),
tt AS (SELECT file_name, line_no, line, len(v) AS n, v[1] AS operation_id, v[2] AS s_from, v[3] AS s_to, v[4] AS s_cur,
              v[5] AS country, v[6] AS status, v[7] AS transaction_type, v[8] AS s_amt, v[9] AS s_ts FROM tf),
tp AS (SELECT *,
              CASE WHEN regexp_full_match(s_from, '-?[0-9]+') THEN TRY_CAST(s_from AS BIGINT) END AS account_number_from,
              CASE WHEN regexp_full_match(s_to, '-?[0-9]+') THEN TRY_CAST(s_to AS BIGINT) END AS account_number_to,
              CASE WHEN regexp_full_match(s_cur, '-?[0-9]+') THEN TRY_CAST(s_cur AS INTEGER) END AS currency_code,
              CASE WHEN regexp_full_match(s_amt, '-?[0-9]+') THEN TRY_CAST(s_amt AS BIGINT) END AS amount,
              CASE WHEN regexp_full_match(s_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?')
                   THEN try_strptime(replace(s_ts, 'T', ' '), ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) END AS transaction_dt
       FROM tt),
tr AS (SELECT *,
              CASE WHEN n <> 9 THEN 'field_count'
                   WHEN (s_from IS NOT NULL AND account_number_from IS NULL) OR (s_to IS NOT NULL AND account_number_to IS NULL)
                     OR (s_cur IS NOT NULL AND currency_code IS NULL) OR (s_amt IS NOT NULL AND amount IS NULL) THEN 'bad_number'
                   WHEN s_ts IS NOT NULL AND transaction_dt IS NULL THEN 'bad_timestamp'
                   WHEN operation_id IS NULL OR status IS NULL OR s_ts IS NULL THEN 'null_value' END AS reason
       FROM tp)
, src AS (SELECT DISTINCT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type,
                 amount, CAST(transaction_dt AS TIMESTAMP) AS transaction_dt FROM tr WHERE reason IS NULL),
b AS (SELECT *, make_timestamp(((epoch_us(transaction_dt) + 500000) // 1000000) * 1000000) AS rdt FROM src),
v AS (SELECT * FROM b
      WHERE operation_id IS NOT NULL AND status IS NOT NULL
        AND length(operation_id) <= 60 AND (length(country) > 30) IS NOT TRUE
        AND length(status) <= 30 AND (length(transaction_type) > 30) IS NOT TRUE),
m AS (SELECT *, max(transaction_dt) OVER (PARTITION BY operation_id, rdt, status) AS mx FROM v),
w AS (SELECT *, count(*) OVER (PARTITION BY operation_id, rdt, status) AS c FROM m WHERE transaction_dt = mx),
k AS (SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type,
             amount, rdt AS transaction_dt FROM w WHERE c = 1)
SELECT * FROM staged_transfers s
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.operation_id = s.operation_id AND k.transaction_dt = s.transaction_dt AND k.status = s.status)
UNION ALL
SELECT * FROM k
