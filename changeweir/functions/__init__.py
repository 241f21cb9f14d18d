"""Column expressions composed of built-in Spark functions.

None of them depends on the session time zone or on ANSI mode.
"""
