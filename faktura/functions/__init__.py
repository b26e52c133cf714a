"""Scalar column functions: parsing, labels, text and formatting."""
