-- Completed operations by month and type of their first done row, and how many were charged back.
WITH d AS (SELECT operation_id, transaction_dt, transaction_type,
                  row_number() OVER (PARTITION BY operation_id ORDER BY transaction_dt, transaction_type NULLS LAST) AS rn
           FROM transfers WHERE status = 'done' AND transaction_dt IS NOT NULL),
c AS (SELECT DISTINCT operation_id AS cb_op FROM transfers WHERE status = 'chargeback')
SELECT CAST(date_trunc('month', d.transaction_dt) AS DATE) AS month, d.transaction_type,
       count(*) AS completed, count(c.cb_op) AS charged_back,
       CAST(count(c.cb_op) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS rate
FROM d LEFT JOIN c ON c.cb_op = d.operation_id
WHERE d.rn = 1
GROUP BY 1, 2
