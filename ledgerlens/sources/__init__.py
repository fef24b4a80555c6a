"""Table sources and sinks: Parquet folders and JDBC databases."""
