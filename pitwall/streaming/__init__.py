"""Structured Streaming jobs: continuous landing, staging and enrichment."""
