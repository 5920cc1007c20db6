-- Every currencies row of 2024-03-15, repeats kept (the exported day read back).
SELECT * FROM currencies
WHERE date_update >= TIMESTAMP '2024-03-15 00:00:00' AND date_update < TIMESTAMP '2024-03-16 00:00:00'
