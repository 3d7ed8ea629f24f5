"""Batch jobs. Each takes a SparkSession and the directory of input tables, and returns a DataFrame.

Jobs that write data also take ``output``, the directory where each run publishes a release (see
``storage.releases``). If it is omitted, they write to a scratch directory that lasts for the application's lifetime.

Each module registers its jobs in ``JOBS``, which exposes them as commands. The companion ``<module>_sql``
module holds the equivalent DuckDB reference queries for the tests.
"""
