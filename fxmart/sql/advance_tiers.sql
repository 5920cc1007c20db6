-- Tiers of staged transfers as of 2023-09-30 and as of 2024-01-31: which change, and their rows.
WITH days AS (SELECT CAST(transaction_dt AS DATE) AS day, count(*) AS n FROM staged_transfers GROUP BY 1),
dates(copy, y, m) AS (VALUES ('old', 2023, 9), ('new', 2024, 1)),
placed AS (
    SELECT copy, day, n,
           CAST(CASE WHEN y - year(day) >= 2 THEN date_trunc('year', day)
                     WHEN 12 * y + m - 12 * year(day) - month(day) >= 3 THEN date_trunc('month', day)
                     ELSE day END AS DATE) AS tier
    FROM days CROSS JOIN dates
),
held AS (SELECT copy, tier, sum(n) AS n, string_agg(CAST(day AS VARCHAR), ',' ORDER BY day) AS days FROM placed GROUP BY copy, tier)
SELECT tier,
       CASE WHEN o.days = w.days THEN 'kept' WHEN w.days IS NULL THEN 'removed' ELSE 'written' END AS change,
       CAST(coalesce(o.n, 0) AS BIGINT) AS rows_before, CAST(coalesce(w.n, 0) AS BIGINT) AS rows_after
FROM (FROM held WHERE copy = 'old') AS o FULL JOIN (FROM held WHERE copy = 'new') AS w USING (tier)
