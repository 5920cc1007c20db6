-- Converted volume, operations and senders per month and country, spellings joined by case and outer spaces.
WITH e AS (SELECT DISTINCT * FROM transfers
    WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
      AND transaction_type IN ('c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming', 'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing')
      AND transaction_dt IS NOT NULL),
q AS (SELECT CAST(date_update AS DATE) AS day, currency_code, currency_code_div AS rate,
             row_number() OVER (PARTITION BY CAST(date_update AS DATE), currency_code ORDER BY date_update DESC, currency_code_div DESC) AS rn
      FROM currencies WHERE currency_code_with = 420 AND currency_code_div IS NOT NULL AND date_update IS NOT NULL)
SELECT CAST(date_trunc('month', transaction_dt) AS DATE) AS month, nullif(lower(trim(country, ' ')), '') AS country,
       CAST(sum(amount * coalesce(rate, CAST(1 AS DECIMAL(5,3)))) AS DECIMAL(38,3)) AS amount_total,
       count(DISTINCT operation_id) AS cnt_transactions, count(DISTINCT account_number_from) AS cnt_senders
FROM e LEFT JOIN q ON q.rn = 1 AND q.day = CAST(transaction_dt AS DATE) AND q.currency_code = e.currency_code
GROUP BY ALL
