"""Structured Streaming jobs: checkpointed streams that upsert into keyed Parquet tables."""
