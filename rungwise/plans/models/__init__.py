"""Models fitted on warehouse data: player strength, race advantage, match outcome, churn and account linking."""
