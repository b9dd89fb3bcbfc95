"""Indicators on transport, consumption and local policy."""
