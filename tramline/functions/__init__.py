"""Row-level expressions.

Every function takes and returns Spark SQL expression strings. Strings compose like `Column`
objects, but a whole projection reaches the JVM in one call instead of one call per operator.
"""
