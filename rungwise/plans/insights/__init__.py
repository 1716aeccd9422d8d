"""Follow-up analyses that go beyond the dashboard, built on the same tables."""
