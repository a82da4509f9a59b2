"""Named jobs over a data folder: each takes ``(spark, root)`` and returns a DataFrame.

Where a job's result can be stated in plain SQL, the module also holds that
SQL (DuckDB dialect, over the stored tables as views) as a constant beside the
job; the tests compare the two.
"""
