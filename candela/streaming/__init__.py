"""Structured Streaming twins of the ingest, indicator, live-quote and alert jobs."""
