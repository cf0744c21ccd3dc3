"""seatledger: contact tracing, purchase analytics and purchase-total regression on Spark.

Every job is a function from DataFrames to a DataFrame, built from Spark SQL
expressions so Catalyst can prune columns, push filters into the Parquet scan and
plan two-phase aggregations.  ``seatledger.plans`` holds the jobs,
``seatledger.operators`` the reusable multi-step operators (order statistics,
least squares, graph traversal), ``seatledger.functions`` column expressions,
``seatledger.sources`` readers and writers, and ``seatledger.streaming`` the
Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
