"""Structured Streaming versions of the ingestion, aggregation and locating jobs."""
