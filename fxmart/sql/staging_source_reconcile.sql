-- Per day, keys only in the resolved source, only in staging, changed, and the same.
WITH d AS (SELECT DISTINCT * FROM transfers WHERE transaction_dt IS NOT NULL AND status IS NOT NULL),
r AS (SELECT *, make_timestamp(((epoch_us(transaction_dt) + 500000) // 1000000) * 1000000) AS rdt FROM d),
m AS (SELECT *, max(transaction_dt) OVER (PARTITION BY operation_id, rdt, status) AS mx FROM r),
w AS (SELECT *, count(*) OVER (PARTITION BY operation_id, rdt, status) AS n FROM m WHERE transaction_dt = mx),
src AS (SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type,
               amount, rdt AS transaction_dt FROM w WHERE n = 1),
j AS (
  SELECT coalesce(s.transaction_dt, t.transaction_dt) AS tdt, s.operation_id AS s_op, t.operation_id AS t_op,
         (s.account_number_from IS NOT DISTINCT FROM t.account_number_from
          AND s.account_number_to IS NOT DISTINCT FROM t.account_number_to
          AND s.currency_code IS NOT DISTINCT FROM t.currency_code
          AND s.country IS NOT DISTINCT FROM t.country
          AND s.transaction_type IS NOT DISTINCT FROM t.transaction_type
          AND s.amount IS NOT DISTINCT FROM t.amount) AS same
  FROM src s FULL OUTER JOIN staged_transfers t
    ON s.operation_id = t.operation_id AND s.transaction_dt = t.transaction_dt AND s.status = t.status
)
SELECT CAST(tdt AS DATE) AS day,
       CAST(sum(CASE WHEN t_op IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS source_only,
       CAST(sum(CASE WHEN s_op IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS staging_only,
       CAST(sum(CASE WHEN s_op IS NOT NULL AND t_op IS NOT NULL AND NOT same THEN 1 ELSE 0 END) AS BIGINT) AS changed,
       CAST(sum(CASE WHEN s_op IS NOT NULL AND t_op IS NOT NULL AND same THEN 1 ELSE 0 END) AS BIGINT) AS same
FROM j GROUP BY 1
