"""Storage for job outputs: plain Parquet folders on any file system that Spark can write to."""
