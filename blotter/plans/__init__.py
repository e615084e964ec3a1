"""Named analysis jobs.  Each public job takes ``(spark, data_dir, ...)`` and returns a DataFrame.

Where a job's result can be stated in SQL, the module carries that statement as a constant
named after what it computes; the test suite runs it in DuckDB and compares.
"""
