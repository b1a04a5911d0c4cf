"""Trend, severity, follow-up and data-quality reports over clean incidents and actions."""
