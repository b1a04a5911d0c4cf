"""Duplicate detection for incidents, actions and persons."""
