"""Structured Streaming jobs: event ingest, live aggregates and alerts."""
