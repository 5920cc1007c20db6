-- Every transfers row of 2024-02-29, repeats kept.
SELECT * FROM transfers
WHERE transaction_dt >= TIMESTAMP '2024-02-29 00:00:00' AND transaction_dt < TIMESTAMP '2024-03-01 00:00:00'
