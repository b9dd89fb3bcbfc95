"""Trends, forecasts and carbon budgets."""
