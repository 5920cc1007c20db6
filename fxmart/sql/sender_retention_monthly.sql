-- Per month of first activity and month since, how many of the senders were active.
WITH active AS (
    SELECT DISTINCT account_number_from AS a, CAST(date_trunc('month', transaction_dt) AS DATE) AS month FROM transfers
    WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
      AND transaction_type IN ('c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming', 'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing')
      AND transaction_dt IS NOT NULL
), firsts AS (SELECT a, min(month) AS cohort_month FROM active GROUP BY a),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month),
months AS (
    SELECT cohort_month, cohort_size,
           CAST(unnest(generate_series(cohort_month, (SELECT max(month) FROM active), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM sizes
), counted AS (SELECT cohort_month, month, count(*) AS n FROM active JOIN firsts USING (a) GROUP BY ALL)
SELECT cohort_month, month, cohort_size, coalesce(n, 0) AS active_senders,
       CAST((20000 * coalesce(n, 0) + cohort_size) // (2 * cohort_size) AS DECIMAL(18,0)) * 0.0001 AS retention
FROM months LEFT JOIN counted USING (cohort_month, month)
