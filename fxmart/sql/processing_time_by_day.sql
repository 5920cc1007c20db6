-- Seconds from first queued to first done per operation, summarised per done day and currency.
WITH q AS (SELECT operation_id, min(transaction_dt) AS start FROM transfers
           WHERE status = 'queued' AND transaction_dt IS NOT NULL GROUP BY 1),
d AS (SELECT operation_id, transaction_dt AS finish, currency_code,
             row_number() OVER (PARTITION BY operation_id ORDER BY transaction_dt, currency_code NULLS LAST) AS rn
      FROM transfers WHERE status = 'done' AND transaction_dt IS NOT NULL),
t AS (SELECT d.finish, d.currency_code, epoch_us(d.finish) - epoch_us(q.start) AS us
      FROM q JOIN d USING (operation_id) WHERE d.rn = 1 AND d.finish >= q.start),
s AS (SELECT *, us / 1e6 AS seconds,
             row_number() OVER (PARTITION BY CAST(finish AS DATE), currency_code ORDER BY us) AS k,
             count(*) OVER (PARTITION BY CAST(finish AS DATE), currency_code) AS n
      FROM t)
SELECT CAST(finish AS DATE) AS day, currency_code, CAST(n AS BIGINT) AS n_operations,
       max(CASE WHEN k = (n + 1) // 2 THEN seconds END) AS median_seconds, max(seconds) AS max_seconds
FROM s GROUP BY CAST(finish AS DATE), currency_code, n
