-- Every transfers row of 2024-03-15, repeats kept (the exported day read back).
SELECT * FROM transfers
WHERE transaction_dt >= TIMESTAMP '2024-03-15 00:00:00' AND transaction_dt < TIMESTAMP '2024-03-16 00:00:00'
