-- Staged transfers with their day.
SELECT *, CAST(transaction_dt AS DATE) AS day FROM staged_transfers
