"""Parse raw feeds into typed rows. Malformed records yield nulls or are dropped without raising."""
