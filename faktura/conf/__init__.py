"""Configuration: fixed domain values and the shipped business rules."""
