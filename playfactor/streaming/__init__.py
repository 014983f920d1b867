"""Structured Streaming jobs that incrementally update play counts, vectors, recommendations and monitoring metrics."""
