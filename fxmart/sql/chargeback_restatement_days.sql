-- Chargeback day and affected eligible day pairs, with the operations linking them.
WITH cb AS (SELECT DISTINCT operation_id, CAST(transaction_dt AS DATE) AS chargeback_day FROM transfers
            WHERE status = 'chargeback' AND transaction_dt IS NOT NULL),
e AS (SELECT DISTINCT operation_id, CAST(transaction_dt AS DATE) AS affected_day FROM transfers WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
    AND transaction_type IN ('c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming', 'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing')
    AND transaction_dt IS NOT NULL)
SELECT chargeback_day, affected_day, count(DISTINCT operation_id) AS n_operations
FROM cb JOIN e USING (operation_id)
GROUP BY 1, 2
