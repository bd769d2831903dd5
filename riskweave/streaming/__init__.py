"""Structured Streaming jobs and the batches they write."""
