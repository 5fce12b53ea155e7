"""Programme-wide reports: volume by day, source and product, and customer participation."""
