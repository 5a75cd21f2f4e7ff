"""Data quality audits for the feeds, lookups and loader logs."""
