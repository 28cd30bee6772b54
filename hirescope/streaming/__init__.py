"""Structured Streaming jobs: incremental posts ingest, daily tables, scoring."""
