-- Rows and distinct rows of each source and staging table.
SELECT 'transfers' AS table_name, (SELECT count(*) FROM transfers) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM transfers)) AS n_distinct_rows
UNION ALL
SELECT 'currencies' AS table_name, (SELECT count(*) FROM currencies) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM currencies)) AS n_distinct_rows
UNION ALL
SELECT 'landed_lines' AS table_name, (SELECT count(*) FROM landed_lines) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM landed_lines)) AS n_distinct_rows
UNION ALL
SELECT 'staged_transfers' AS table_name, (SELECT count(*) FROM staged_transfers) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM staged_transfers)) AS n_distinct_rows
UNION ALL
SELECT 'staged_rates' AS table_name, (SELECT count(*) FROM staged_rates) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM staged_rates)) AS n_distinct_rows
UNION ALL
SELECT 'mart_metrics' AS table_name, (SELECT count(*) FROM mart_metrics) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM mart_metrics)) AS n_distinct_rows
