"""Incremental ingestion of landed event files with Structured Streaming."""
