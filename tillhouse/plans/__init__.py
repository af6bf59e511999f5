"""ETL jobs that load CSV files into staging, the snowflake schema and the data marts."""
