"""DataFrame operators: staging, enrichment, marts, race reports, landing checks and quality rules."""
