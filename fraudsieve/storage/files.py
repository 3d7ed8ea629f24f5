"""Hadoop FileSystem helpers for operations that DataFrame readers and writers don't provide."""

from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from fraudsieve.errors import StorageError


class ListedFile(NamedTuple):
    """A file's fully qualified ``location``, file system ``path`` and ``name`` relative to the listed folder."""

    location: str
    path: str
    name: str
    size: int
    modified: int


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a folder, or return an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def list_files(spark: SparkSession, folder: str) -> list[ListedFile]:
    """Recursively list a folder's files, including hidden ones, or return an empty list if it doesn't exist."""
    fs, root = _resolve(spark, folder)
    files = []
    stack = [(root, "")] if fs.exists(root) else []
    while stack:
        parent, prefix = stack.pop()
        for entry in fs.listStatus(parent):
            location = entry.getPath()
            name = prefix + location.getName()
            if entry.isDirectory():
                stack.append((location, f"{name}/"))
            else:
                path = location.toUri().getPath()
                files.append(
                    ListedFile(
                        location.toString(),
                        path,
                        name,
                        entry.getLen(),
                        entry.getModificationTime(),
                    )
                )
    return files


def make_empty_file(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    if not fs.rename(hadoop_path, _resolve(spark, new_path)[1]):
        raise StorageError(f"{path} could not be renamed to {new_path}.")


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller named and created in this run."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


class TemporaryFolder:
    """A new, uniquely named folder in ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/fraudsieve-{uuid4().hex}"
        self._system, self._location = _resolve(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet folder and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def append_rows(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Append rows to a Parquet folder.

    By default, all writes to a folder share one staging directory and a commit publishes everything in it,
    including files left by a killed application. A unique attempt ID isolates this write.
    """
    writer = rows.write.option(
        "mapreduce.job.application.attempt.id", uuid4().int % 2**31
    )
    writer.partitionBy(*partition_by).mode("append").parquet(path)
