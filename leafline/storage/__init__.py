"""Output storage: scratch space, atomically committed tables and data quality reports."""
