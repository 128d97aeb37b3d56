"""Sources and sinks: Parquet tables, CSV lines and files, JSON records, JDBC."""
