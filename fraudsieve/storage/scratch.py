"""Intermediate tables staged on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.errors import StorageError
from fraudsieve.storage import files

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

# Temporary folders to delete when the innermost ``temporary_tables`` block exits.
_scoped_temp_folders: ContextVar[list[files.TemporaryFolder]] = ContextVar("staged")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which may be left unset only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise StorageError(
            f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that every executor can reach."
        )
    return f"file:{_get_local_temp_folder().name}"


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a process-wide temporary folder that is deleted on interpreter exit."""
    return tempfile.TemporaryDirectory(prefix="fraudsieve-", ignore_cleanup_errors=True)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the Spark application exits."""
    return files.TemporaryFolder(spark, get_shared_folder(spark)).path


def create_temporary_folder(spark: SparkSession) -> str:
    """Create an empty folder scoped to the enclosing ``temporary_tables`` block, or otherwise to the application."""
    return _create_tracked_folder(spark, _scoped_temp_folders.get([]))


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage.

    Uses Parquet rather than ``checkpoint()`` so that downstream steps can prune columns, read row counts
    from file footers and plan joins using the actual table size.
    """
    return files.write_table(df, f"{create_temporary_folder(df.sparkSession)}/rows")


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the folders created by ``stage`` and ``create_temporary_folder`` within this block.

    Can also be used as a decorator.
    """
    folders: list[files.TemporaryFolder] = []
    token = _scoped_temp_folders.set(folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in folders:
            folder.remove()


def staged_result[**Arguments](
    step: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a step to stage its result and then delete its intermediate tables."""

    @wraps(step)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        outer_scope_folders = _scoped_temp_folders.get([])
        with temporary_tables():
            df = step(*args, **kwargs)
            return files.write_table(
                df,
                f"{_create_tracked_folder(df.sparkSession, outer_scope_folders)}/rows",
            )

    return wrapper


def _create_tracked_folder(
    spark: SparkSession, folders: list[files.TemporaryFolder]
) -> str:
    folder = files.TemporaryFolder(spark, get_shared_folder(spark))
    folders.append(folder)
    return folder.path
