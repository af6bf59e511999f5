"""Data-quality reports on extracts, staging, the fact feed, the warehouse and the marts."""
