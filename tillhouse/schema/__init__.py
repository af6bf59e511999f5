"""Table schemas and the mappings from staging columns to dimensions."""
