"""Shared helpers for the operators, implemented entirely with Spark built-in functions."""
