-- Staged rows per age tier as of 2024-09-30, with distinct days and the first and last day.
WITH d AS (SELECT CAST(transaction_dt AS DATE) AS day FROM staged_transfers),
t AS (SELECT day,
             CASE WHEN 2024 - year(day) >= 2 THEN make_date(year(day), 1, 1)
                  WHEN (12 * 2024 + 9) - (12 * year(day) + month(day)) >= 3 THEN make_date(year(day), month(day), 1)
                  ELSE day END AS tier
      FROM d)
SELECT tier, count(*) AS n_rows, count(DISTINCT day) AS n_days, min(day) AS first_day, max(day) AS last_day FROM t GROUP BY tier
