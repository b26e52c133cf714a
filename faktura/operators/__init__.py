"""Operators: DataFrame transformations of the triage jobs."""
