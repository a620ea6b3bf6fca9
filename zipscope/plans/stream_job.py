"""The streaming jobs over the stored service requests, run until every file is processed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from zipscope.session import dataset_key, work_dir
from zipscope.sources.tables import table_path
from zipscope.streaming import complaints as streams


def _arrivals(spark: SparkSession, input_dir: str) -> DataFrame:
    """The stored table as a stream, whether it is one file or a folder of files."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_path(input_dir, "complaints"))
    if path.getFileSystem(conf).getFileStatus(path).isDirectory():
        return streams.arrivals(spark, str(path))
    return streams.arrivals(spark, input_dir, pattern=str(path.getName()))


def _run_folder(spark: SparkSession, input_dir: str, name: str) -> str:
    return f"{work_dir(spark)}/streams/{dataset_key(input_dir)}/{name}-{uuid.uuid4().hex[:12]}"


def complaints_latest_state_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Current version of every request, merged as the files arrive."""
    folder = _run_folder(spark, input_dir, "latest-state")
    streams.start_latest_state(spark, _arrivals(spark, input_dir), f"{folder}/state", f"{folder}/checkpoint").awaitTermination()
    return streams.current_state(spark, f"{folder}/state")


def complaint_scores_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """ZIP scores kept current as the files arrive."""
    folder = _run_folder(spark, input_dir, "scores")
    streams.start_complaint_scores(spark, _arrivals(spark, input_dir), f"{folder}/counts", f"{folder}/checkpoint").awaitTermination()
    return streams.current_scores(spark, f"{folder}/counts")


def daily_noise_counts_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily on-time noise requests per ZIP, counted as the files arrive."""
    folder = _run_folder(spark, input_dir, "daily-noise")
    streams.start_daily_noise_counts(spark, _arrivals(spark, input_dir), f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    return streams.current_daily_noise_counts(spark, f"{folder}/out")
