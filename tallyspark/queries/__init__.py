"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the stored tables (``txn_raw.parquet`` and the
others). SQL beside a query states its expected result for tests.
"""
