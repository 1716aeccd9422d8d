"""Data quality checks: corrupt files, lossy records, gaps, corrections and reconciliation."""
