"""tallyspark: retail transaction analytics on Spark.

The library turns raw e-commerce transaction lines into a clean sales table and
derives the report and dashboard tables a retail analytics team reads from it.
Every step is a function from DataFrame to DataFrame built from Spark's own
expressions, so Catalyst plans the work and it scales with the cluster.

Subpackages:

* ``sources``   -- reading the raw tables, the CSV export feed and CSV sinks.
* ``functions`` -- column expressions: calendar parts, labels, keyed draws, pricing.
* ``operators`` -- cleaning, exact quantiles, profiling, reports, dashboard panels,
  all-slice precomputation, synthetic data and audits.
* ``plans``     -- jobs that chain operators and write their outputs.
* ``streaming`` -- incremental versions of the cleaning and ingest jobs.
* ``queries``   -- one function per named query, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
