"""Structured Streaming ingest: message log to history and raw layers, with checkpoints."""
