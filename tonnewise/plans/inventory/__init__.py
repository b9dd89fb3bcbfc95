"""Emissions inventory loading, edition tracking and data quality checks."""
