"""Structured Streaming versions of the ingest jobs: landed lines and price records as streams."""
