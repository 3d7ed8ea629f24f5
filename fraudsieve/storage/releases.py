"""Atomic publishing of job outputs.

Each run writes its tables and models to a new folder, ``<output>/run-000007-<id>``, and writes a commit
marker last. Readers use the latest published run, so a rerun replaces the entire output atomically and an
interrupted run leaves the previous one current. Nothing is overwritten or deleted.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.errors import StorageError
from fraudsieve.parallel import run_concurrently
from fraudsieve.storage import files
from fraudsieve.storage.scratch import create_scratch_folder

_PUBLISHED_MARKER = "_PUBLISHED"
_RUN_NAME_PATTERN = re.compile(r"run-(\d+)-[0-9a-f]+")


@dataclass(frozen=True)
class Release:
    """The output of one run: one folder per table or model."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame that reads from it."""
        return files.write_table(rows, self.path(name))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write tables concurrently and return DataFrames that read from them, keyed by name."""
        write_tasks = [partial(self.write, name, rows) for name, rows in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, write_tasks)))


@contextmanager
def publish(spark: SparkSession, output: str | None) -> Iterator[Release]:
    """Yield a new release in ``output`` and publish it if the block exits without an error.

    Without an ``output``, the release is written to a scratch folder that is deleted on application exit.
    """
    output = output or create_scratch_folder(spark)
    last_run_no = max((run_no for run_no, _ in _list_runs(spark, output)), default=0)
    release = Release(spark, f"{output}/run-{last_run_no + 1:06d}-{uuid4().hex[:8]}")
    yield release
    files.make_empty_file(spark, release.path(_PUBLISHED_MARKER))


def find_release(spark: SparkSession, output: str) -> Release | None:
    """Return the latest published release in ``output``, or None if there is none."""
    for _, name in sorted(_list_runs(spark, output), reverse=True):
        release = Release(spark, f"{output}/{name}")
        if files.exists(spark, release.path(_PUBLISHED_MARKER)):
            return release
    return None


def get_current_release(spark: SparkSession, output: str) -> Release:
    """Return the latest published release in ``output``, or raise ``StorageError`` if there is none."""
    release = find_release(spark, output)
    if release is None:
        raise StorageError(f"No finished run was found in {output}.")
    return release


def _list_runs(spark: SparkSession, output: str) -> list[tuple[int, str]]:
    matches = map(_RUN_NAME_PATTERN.fullmatch, files.list_names(spark, output))
    return [(int(match[1]), match[0]) for match in matches if match]
