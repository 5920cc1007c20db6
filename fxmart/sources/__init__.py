"""Sources and sinks: Parquet source tables, CSV files, landed lines, JDBC and the warehouse."""
