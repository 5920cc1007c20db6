-- The mart without the rows of 2023-05-01.
SELECT * FROM mart_metrics WHERE CAST(date_update AS DATE) <> DATE '2023-05-01'
