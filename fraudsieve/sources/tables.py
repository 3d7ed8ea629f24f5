"""Readers for the input tables. Table ``name`` is the Parquet file or folder ``<data_dir>/<name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.frames import require_columns
from fraudsieve.schema import AMOUNT, KEY, LABEL, TABLE_SCHEMAS
from fraudsieve.storage import files

# Maximum micro-batch size per core, which bounds each batch while a stream processes a backlog.
BATCH_BYTES_PER_CORE = 2**30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a fixed-schema table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``card_txns``, the payments used for profiling and training, inferring its feature columns."""
    return _read_payments(
        spark, table_path(data_dir, "card_txns"), (KEY, AMOUNT, LABEL)
    )


def read_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``incoming_txns``, the payments to score, inferring its feature columns."""
    return _read_payments(spark, table_path(data_dir, "incoming_txns"), (KEY, AMOUNT))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's existing and newly added files using its declared schema."""
    path = table_path(data_dir, name)
    if files.is_file(spark, path):
        # The file source accepts a folder or a glob pattern, but not a single file path.
        path = table_path(data_dir, "{" + name + "}")
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def _read_payments(
    spark: SparkSession, path: str, required_cols: Sequence[str]
) -> DataFrame:
    df = spark.read.parquet(path)
    require_columns(df, required_cols, path)
    return df
