"""Data cleaning, record linkage and analytics for manually entered hospital safety incident reports, on Spark."""

__version__ = "0.1.0"
