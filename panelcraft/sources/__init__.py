"""Table sources and sinks: Parquet tables, delimited text, JDBC, snapshots and exports."""
