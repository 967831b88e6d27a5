"""Structured Streaming ingestion of response logs and downloads."""
