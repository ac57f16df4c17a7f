"""Structured Streaming jobs: page-view ingest, scoped sales lines and
incrementally maintained member, shop and product counts."""
