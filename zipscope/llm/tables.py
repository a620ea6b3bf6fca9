"""Reading corpus tables and keeping intermediate results in the shared work folder."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zipscope.session import ship_package, work_dir

#: Folders written by ``stored`` within each open ``temporary_tables``, the innermost last.
_TEMPORARY: list[list[str]] = []


def map_batches(df: DataFrame, function: Callable, schema: StructType | str) -> DataFrame:
    """``mapInArrow`` for functions that import from this package.

    Workers outlive their tasks, so a task returns its free memory to the system when it ends.
    """

    def tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from function(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim:  # only some C libraries have it
                trim(0)

    ship_package(df.sparkSession)
    return df.mapInArrow(tidy, schema)


def corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """One corpus table, stored as ``<input_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{input_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder that the driver and every executor can reach."""
    return f"{work_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then read files that outlive any executor instead of repeating the
    work, and values that depend on the partitioning stay as they were written.
    With ``keep`` the table outlives an open ``temporary_tables``.
    """
    folder = new_folder(df.sparkSession, name)
    if _TEMPORARY and not keep:
        _TEMPORARY[-1].append(folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that operators store within the block when it ends.

    Results that are read later must be written within the block, by ``stored(..., keep=True)``
    or to a place of the caller's own.
    """
    _TEMPORARY.append([])
    try:
        yield
    finally:
        for folder in _TEMPORARY.pop():
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
