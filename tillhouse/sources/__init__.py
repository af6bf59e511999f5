"""Data sources and sinks: CSV extracts, Parquet folders and JDBC databases."""
