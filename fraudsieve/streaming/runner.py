"""Utilities to start a streaming job's queries, await them and read their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fraudsieve.session import default_settings, get_local_shuffle_config
from fraudsieve.storage.keyed_table import KeyedTable
from fraudsieve.storage.scratch import create_scratch_folder

# Applied unless the session overrides them. Spark's default state store keeps all state on the executor heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count costs an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_POLL_SECONDS = 1


class StreamJob:
    """Context manager for the streaming queries that write to one output folder. Awaits all of them on exit."""

    def __init__(
        self, spark: SparkSession, output: str | None, interval: float | None = None
    ) -> None:
        self.spark = spark
        self.output = output or create_scratch_folder(spark)
        self.interval = interval
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> StreamJob:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        try:
            if exc_type is None:
                self._wait()
        finally:
            for query in self._queries:
                query.stop()

    def path(self, name: str) -> str:
        return f"{self.output}/{name}"

    def start(self, name: str, writer: DataStreamWriter) -> None:
        """Start a query with its own checkpoint and the job's trigger."""
        trigger = (
            {"processingTime": f"{self.interval} seconds"}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", self.path(f"checkpoints/{name}")
        ).trigger(**trigger)
        with default_settings(
            self.spark, STATE_STORE_CONFIG | get_local_shuffle_config(self.spark)
        ):
            self._queries.append(writer.start())

    def append(self, name: str, stream_df: DataFrame, partition_by: str) -> None:
        """Append a stream to the Parquet table ``name``. The file sink's metadata log makes this exactly-once."""
        self.start(
            name,
            stream_df.writeStream.format("parquet")
            .partitionBy(partition_by)
            .option("path", self.path(name)),
        )

    def upsert(self, name: str, stream_df: DataFrame, keys: list[str]) -> KeyedTable:
        """Upsert a streaming aggregate into the keyed table ``name``. Only changed rows are written."""
        table = KeyedTable(self.spark, self.path(name), keys, stream_df.schema)
        self.start(
            name, stream_df.writeStream.outputMode("update").foreachBatch(table.upsert)
        )
        return table

    def catch_up(self) -> None:
        """Await the queries started so far, so the next one can read their output. No-op if ``interval`` is set."""
        if not self.interval:
            self._wait()

    def _wait(self) -> None:
        """Wait for all queries to terminate, polling so that a failure in any of them is raised promptly."""
        active_queries = self._queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
