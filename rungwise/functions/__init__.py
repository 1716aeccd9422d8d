"""Scalar functions.

Each function takes and returns Spark SQL expression strings, so one definition works in ``selectExpr``,
``where``, ``functions.expr`` and, through :mod:`rungwise.functions.registration`, plain SQL, and always
runs as generated code in the JVM.
"""
