-- Operations by the day of their first row, and how many reached each status.
WITH u AS (SELECT * FROM transfers WHERE transaction_dt IS NOT NULL AND status IS NOT NULL),
o AS (SELECT operation_id, min(transaction_dt) AS first_dt,
             max(CASE WHEN status = 'queued' THEN 1 ELSE 0 END) AS q,
             max(CASE WHEN status = 'in_progress' THEN 1 ELSE 0 END) AS p,
             max(CASE WHEN status = 'done' THEN 1 ELSE 0 END) AS d,
             max(CASE WHEN status = 'blocked' THEN 1 ELSE 0 END) AS b,
             max(CASE WHEN status = 'chargeback' THEN 1 ELSE 0 END) AS c
      FROM u GROUP BY operation_id)
SELECT CAST(first_dt AS DATE) AS day, count(*) AS started,
       CAST(sum(q) AS BIGINT) AS queued, CAST(sum(p) AS BIGINT) AS in_progress, CAST(sum(d) AS BIGINT) AS done,
       CAST(sum(b) AS BIGINT) AS blocked, CAST(sum(c) AS BIGINT) AS chargeback,
       CAST(sum(CASE WHEN d = 0 AND b = 0 THEN 1 ELSE 0 END) AS BIGINT) AS no_outcome
FROM o GROUP BY 1
