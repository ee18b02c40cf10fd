"""Whole jobs over a data folder: ``jobs`` (one per query) and ``risk_report``."""
