"""Ladder and pro-match analytics for a ranked 1v1 strategy game, on Apache Spark."""

__version__ = "0.1.0"
