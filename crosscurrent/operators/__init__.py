"""DataFrame transformations shared by the batch and streaming jobs.

Articles, polls, ticks and model responses can have skewed keys, so they are always pre-aggregated
before a shuffle. Windows over a series process at most one row per calendar day.
"""
