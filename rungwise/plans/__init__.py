"""Analyses implemented as DataFrame transformations.

Every subpackage has a ``queries`` module whose functions take ``(spark, data_dir)`` and run one analysis
directly against the archive. Most also have a ``sql`` directory with equivalent DuckDB queries.
"""
