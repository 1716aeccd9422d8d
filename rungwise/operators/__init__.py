"""Reusable, domain-agnostic DataFrame operators.

None of them uses a broadcast hint: Spark broadcasts a join side only when its estimated or measured size is
below the session threshold, and shuffles it otherwise.
"""
