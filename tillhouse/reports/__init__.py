"""Analytical warehouse reports that complement the materialized marts."""
