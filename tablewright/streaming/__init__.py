"""Incremental loads driven by newly arrived files (Structured Streaming)."""
