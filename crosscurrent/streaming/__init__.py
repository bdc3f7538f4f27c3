"""Structured Streaming jobs.

Late data must never be dropped, so watermarks cannot be used to bound Spark's state. The queries
are therefore stateless: each micro-batch is written idempotently to a date-partitioned table, so
replaying a batch has no effect.
"""
