"""Sinks: replaceable tables, partitioned staging and JDBC.

All writers are safe to rerun after a failure: a published table gets a new
version folder and readers take the newest committed one, and a partitioned
write replaces only the partitions present in the run.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from zipscope.sources.tables import CSV_DIALECT

_VERSION = re.compile(r"^v(\d{10})$")

#: One task reads a whole CSV file, so files stay small however many rows a task writes.
CSV_ROWS_PER_FILE = 50_000


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Store a result for the next stage as Parquet or headered CSV; ``mode`` as in Spark's writer.

    ``sources.tables.csv_scan`` reads the CSV back without a change. Only rows whose one and only
    column is null get lost there, as they would be blank lines.
    """
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_DIALECT, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", maxRecordsPerFile=CSV_ROWS_PER_FILE)
    writer.save(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as the new content of the table at ``path`` and return the stored rows.

    The rows go to a fresh version folder; the table is its newest committed
    version, so readers never see a half-written table, a rerun after a stop
    simply publishes again (no duplicates), and earlier runs' files are never
    deleted.
    """
    target = version_path(path, _next_version(spark, path))
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current content of a published table."""
    versions = committed_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed version under {path}")
    return spark.read.parquet(version_path(path, versions[-1]))


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write Parquet partitioned by columns, replacing only the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def jdbc_sink(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, mode: str = "overwrite") -> None:
    """Write a table to a SQL database over JDBC.

    The default mode replaces the table content (truncating instead of dropping
    it, so grants and indexes survive), which makes a rerun leave exactly the
    written rows. ``mode="append"`` adds rows and duplicates them on a rerun.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    writer.mode(mode).save()


def hadoop_folder(spark: SparkSession, path: str):
    """File system, Hadoop path and JVM for work on folders."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def _versions(spark: SparkSession, path: str, committed: bool) -> list[int]:
    fs, folder, jvm = hadoop_folder(spark, path)
    found = []
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        match = _VERSION.match(status.getPath().getName())
        if match and (not committed or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
            found.append(int(match[1]))
    return sorted(found)


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers under a table whose writes completed."""
    return _versions(spark, path, committed=True)


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/v{version:010d}"


def _next_version(spark: SparkSession, path: str) -> int:
    """One past every version folder present, committed or left behind by a stopped run."""
    return max(_versions(spark, path, committed=False), default=0) + 1
