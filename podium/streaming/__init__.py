"""Structured Streaming jobs: the producer and the three topic consumers."""
