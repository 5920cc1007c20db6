-- Distinct transfers rows that count toward the mart, with their day.
SELECT DISTINCT *, CAST(transaction_dt AS DATE) AS day
FROM transfers
WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
  AND transaction_type IN ('c2a_incoming', 'c2b_partner_incoming', 'sbp_incoming', 'sbp_outgoing', 'transfer_incoming', 'transfer_outgoing')
  AND transaction_dt IS NOT NULL
