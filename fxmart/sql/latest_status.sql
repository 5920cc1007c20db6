-- Latest usable row of every operation, later lifecycle steps winning at equal times.
WITH u AS (SELECT DISTINCT * FROM transfers WHERE transaction_dt IS NOT NULL AND status IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY operation_id ORDER BY transaction_dt DESC,
                  CASE status WHEN 'queued' THEN 1 WHEN 'in_progress' THEN 2 WHEN 'blocked' THEN 3
                              WHEN 'done' THEN 4 WHEN 'chargeback' THEN 5 ELSE 0 END DESC,
                  status DESC) AS rn,
             count(*) OVER (PARTITION BY operation_id) AS n
      FROM u)
SELECT operation_id, status, transaction_dt AS status_dt, n AS n_steps FROM r WHERE rn = 1
