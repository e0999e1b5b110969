"""Utilities for paths and intermediate tables on the cluster's shared file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

# A materialized table's shuffle files are never reread, but by default they use disk space until garbage collection.
_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class SharedPath:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._files, self._path = _get_hadoop_fs_and_path(spark, path)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of this folder's entries, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def touch(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._path, False).close()

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toUri().toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema that the optimizer can prune from joins and unions."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS row) LIMIT 0"
    )


def read_parquet(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if ``paths`` is empty."""
    return (
        spark.read.schema(schema).parquet(*map(escape_glob, paths))
        if paths
        else create_empty_df(spark, schema)
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the working folder shared by all executors.

    The folder must be configured on a cluster. Only local mode, where all tasks share one disk, falls
    back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowatlas-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared working folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read it back, so it is computed once and survives executor loss.

    This truncates the lineage of iterative jobs. Unlike a checkpoint, it also replaces the optimizer's
    size estimate, which every join inflates, with the actual size.
    """
    return _stored(rows, new_temp_path(rows.sparkSession, "table"))


class Workspace(AbstractContextManager):
    """Context manager that tracks a job's intermediate tables and deletes them when freed or on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, for intermediate data that the job's result will not reference."""
        folder = new_temp_path(self._spark, "stage")
        try:
            table = _stored(rows, folder)
        except Exception:
            self._remove(folder)
            raise
        self._folders[table] = folder
        return table

    def free(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`store`, ignoring any other DataFrames."""
        for table in tables:
            if table in self._folders:
                self._remove(self._folders.pop(table))

    def __exit__(self, *_) -> None:
        self.free(*self._folders)

    def _remove(self, staging_folder: str) -> None:
        fs, path = _get_hadoop_fs_and_path(self._spark, staging_folder)
        fs.delete(path, True)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, for data reused by several writes. The staging folder is deleted on exit."""
    with Workspace(rows.sparkSession) as workspace:
        yield workspace.store(rows)


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        rows.write.parquet(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, original_value)
    return spark.read.schema(rows.schema).parquet(escape_glob(folder))


def _get_hadoop_fs_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Get the Hadoop FileSystem and Path through the JVM gateway, since PySpark has no API for them."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
