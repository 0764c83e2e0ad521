"""Structured Streaming jobs: ingest, monitoring and stateful market views."""
