"""Structured Streaming jobs: continuous archive ingestion and running
per-quarter monitors over arriving survey responses."""
