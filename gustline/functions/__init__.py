"""Row-level and aggregate expressions shared by batch and streaming jobs.

The helpers take and return Spark SQL expression strings, so a rule set with hundreds of terms
reaches the JVM in a single call and Catalyst compiles it like any other expression.
"""
