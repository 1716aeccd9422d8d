"""Jobs that keep stored tables and published files up to date. Each is safe to interrupt and rerun."""
