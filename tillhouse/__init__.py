"""A retail sales warehouse on Spark: CSV extracts to a snowflake schema and reporting marts."""
