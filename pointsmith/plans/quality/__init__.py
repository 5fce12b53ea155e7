"""Data quality checks: referential integrity, reconciliation, duplicates and suspicious accounts."""
