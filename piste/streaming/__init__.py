"""Structured Streaming jobs over the fetch log and landed batches."""
