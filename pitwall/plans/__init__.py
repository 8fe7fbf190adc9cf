"""End-to-end jobs: landing, incremental refresh, upserts and per-query runs over a warehouse folder."""
