"""Domain-agnostic DataFrame operators: row numbering, lookup joins, graphs and matching."""
