"""Structured Streaming jobs: continuous ingest and live dashboard tiles."""
