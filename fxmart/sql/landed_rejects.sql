-- Malformed data lines of both kinds of landed files, with the first reason they fail.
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
,
rl AS (SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS cl
       FROM landed_lines WHERE file_name LIKE 'currencies/%' AND line_no > 1),
rf AS (SELECT file_name, line_no, line, list_transform(regexp_extract_all(',' || cl, ',( *"(?:[^"]|"")*" *|[^,]*)', 1),
                        lambda x: nullif(trim(CASE WHEN regexp_full_match(trim(x), '".*"')
                                              THEN replace(substr(trim(x), 2, length(trim(x)) - 2), '""', '"')
                                              ELSE trim(x) END), '')) AS v FROM rl WHERE trim(cl) <> ''),
rt AS (SELECT file_name, line_no, line, len(v) AS n, v[1] AS s_ts, v[2] AS s_cur, v[3] AS s_with, v[4] AS s_rate FROM rf),
rp AS (SELECT *,
              CASE WHEN regexp_full_match(s_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?')
                   THEN try_strptime(replace(s_ts, 'T', ' '), ['%Y-%m-%d %H:%M:%S.%g', '%Y-%m-%d %H:%M:%S']) END AS date_update,
              CASE WHEN regexp_full_match(s_cur, '-?[0-9]+') THEN TRY_CAST(s_cur AS INTEGER) END AS currency_code,
              CASE WHEN regexp_full_match(s_with, '-?[0-9]+') THEN TRY_CAST(s_with AS INTEGER) END AS currency_code_with,
              CASE WHEN regexp_full_match(s_rate, '-?[0-9]+(\.[0-9]+)?')
                    AND TRY_CAST(s_rate AS DECIMAL(5,3)) = TRY_CAST(s_rate AS DECIMAL(38,10))
                   THEN TRY_CAST(s_rate AS DECIMAL(5,3)) END AS currency_code_div
       FROM rt),
rr AS (SELECT *,
              CASE WHEN n <> 4 THEN 'field_count'
                   WHEN (s_cur IS NOT NULL AND currency_code IS NULL) OR (s_with IS NOT NULL AND currency_code_with IS NULL)
                     OR (s_rate IS NOT NULL AND currency_code_div IS NULL) THEN 'bad_number'
                   WHEN s_ts IS NOT NULL AND date_update IS NULL THEN 'bad_timestamp'
                   WHEN s_ts IS NULL OR s_cur IS NULL OR s_with IS NULL OR s_rate IS NULL THEN 'null_value' END AS reason
       FROM rp)
SELECT file_name, line_no, line, reason FROM tr WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, line_no, line, reason FROM rr WHERE reason IS NOT NULL
