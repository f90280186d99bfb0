"""Text-corpus operators for building training data: scoring, deduplication, mixing and sharding."""
