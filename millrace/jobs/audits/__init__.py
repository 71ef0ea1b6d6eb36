"""Data audits for completeness, freshness, latency, skew and quality."""
