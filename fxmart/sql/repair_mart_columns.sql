-- The stored mart with sender count and ratio swapped back on rows before 2023-04-19.
SELECT date_update, currency_from, amount_total, cnt_transactions,
       CASE WHEN CAST(date_update AS DATE) < DATE '2023-04-19' THEN
              CASE WHEN CAST(trunc(avg_transactions_per_account) AS INTEGER) <> 0 THEN
                CAST(CAST((200 * cnt_transactions + CAST(trunc(avg_transactions_per_account) AS INTEGER))
                          // (2 * CAST(trunc(avg_transactions_per_account) AS INTEGER)) AS DECIMAL(18,0))
                     * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(16,2)) END
            ELSE avg_transactions_per_account END AS avg_transactions_per_account,
       CASE WHEN CAST(date_update AS DATE) < DATE '2023-04-19' THEN CAST(trunc(avg_transactions_per_account) AS INTEGER)
            ELSE cnt_accounts_make_transactions END AS cnt_accounts_make_transactions
FROM mart_metrics
