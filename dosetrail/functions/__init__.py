"""Scalar functions.

Each takes and returns Spark SQL expression strings for use in ``selectExpr`` or ``expr``. The tables here are wide,
and a projection passed as SQL needs one JVM call, whereas the equivalent ``Column`` tree needs thousands.
"""
