"""Spark pipelines for emission trends, carbon budgets and climate indicators across a territory hierarchy."""

from tonnewise.session import build_session
from tonnewise.settings import SWEDISH_NAMING, Horizon, Naming, NationalYears, Transport

__all__ = [
    "SWEDISH_NAMING",
    "Horizon",
    "Naming",
    "NationalYears",
    "Transport",
    "build_session",
]
