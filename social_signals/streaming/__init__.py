"""Structured Streaming jobs: live and recorded chat ingest, windowed volume."""
