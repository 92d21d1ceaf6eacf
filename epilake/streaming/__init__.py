"""Continuous ingestion of the cases feed with Structured Streaming."""
