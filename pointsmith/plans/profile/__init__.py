"""The behavioural profile (one row per customer), with its variants, history and maintenance."""
