"""Emission breakdowns by sector and territory."""
