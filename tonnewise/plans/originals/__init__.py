"""Ingestion of the statistics providers' raw files into the source tables and published datasets."""
