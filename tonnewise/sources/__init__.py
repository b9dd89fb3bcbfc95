"""Readers and writers: source tables, CSV and workbook files, published datasets and keyed tables."""
