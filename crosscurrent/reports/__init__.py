"""Aggregate reports on feed health, rule results, dataset quality and model performance."""
