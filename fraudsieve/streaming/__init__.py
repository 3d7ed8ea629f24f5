"""Streaming jobs that process new files in the input tables and incrementally update the tables in ``output``.

By default, a job processes all available data, stops and returns its table. Rerunning it with the same
``output`` resumes from its checkpoints. If ``interval`` is set, the job keeps running and polls for new files
every ``interval`` seconds.

No job sets a watermark: duplicates and outcome reports can arrive weeks late, and each record must still be
counted exactly once. State therefore grows with the number of distinct IDs. It holds only IDs and small
aggregates, and is stored on disk in RocksDB.
"""
