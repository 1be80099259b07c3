"""Continuous jobs: activity ingest, incremental detection and per-snapshot resource rules."""
