"""Structured Streaming jobs: continuous ingest and scoring of files and the feed."""
