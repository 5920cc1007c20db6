-- Staging rates after loading the good rows of all landed rate files as one batch.
WITH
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
, rsrc AS (SELECT DISTINCT CAST(date_update AS TIMESTAMP) AS date_update, currency_code, currency_code_with, currency_code_div
           FROM rr WHERE reason IS NULL),
rb AS (SELECT *, make_timestamp(((epoch_us(date_update) + 500000) // 1000000) * 1000000) AS rdt FROM rsrc),
rv AS (SELECT * FROM rb
       WHERE currency_code IS NOT NULL AND currency_code_with IS NOT NULL AND currency_code_div IS NOT NULL
         AND currency_code_div > 0 AND currency_code <> currency_code_with),
rm AS (SELECT *, min(currency_code_div) OVER (PARTITION BY currency_code, currency_code_with, rdt) AS lo,
                 max(currency_code_div) OVER (PARTITION BY currency_code, currency_code_with, rdt) AS hi
       FROM rv),
rk AS (SELECT DISTINCT rdt AS date_update, currency_code, currency_code_with, currency_code_div FROM rm WHERE lo = hi)
SELECT * FROM staged_rates s
WHERE NOT EXISTS (SELECT 1 FROM rk WHERE rk.currency_code = s.currency_code AND rk.currency_code_with = s.currency_code_with
                  AND rk.date_update = s.date_update)
UNION ALL
SELECT * FROM rk
