"""Service requests as they arrive: current state, ZIP scores and daily noise counts.

Every job reads arrival files with the declared schema and keeps its progress
in a checkpoint folder, so a restarted query resumes after the last committed
micro-batch. Each micro-batch writes its results as version ``batch_id + 1``
of small versioned tables, always built from the version left by the batch
before; a batch replayed after a failure therefore rewrites the same version
with the same rows, which makes the outputs exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zipscope.operators import complaints, noise
from zipscope.sources.schemas import schema_of
from zipscope.sources.merged import merge_latest, newest_per_key, read_merged, read_updates
from zipscope.sources.sinks import committed_versions, version_path


def arrivals(spark: SparkSession, source_dir: str, files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """Stream the Parquet arrival files of ``source_dir`` (oldest first) with the declared schema.

    A micro-batch takes all waiting files unless ``files_per_batch`` limits it.
    ``pattern`` selects files by name.
    """
    reader = spark.readStream.schema(schema_of("complaints"))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern is not None:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(source_dir)


def _base_version(batch_id: int) -> int | None:
    """Version that the batch before this one wrote (versions are batch ids + 1)."""
    return batch_id or None


def read_version(spark: SparkSession, path: str, version: int | None) -> DataFrame | None:
    return spark.read.parquet(version_path(path, version)) if version is not None else None


def _run(query_df: DataFrame, fn, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    writer = query_df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# Current state of every request -------------------------------------------------------


def start_latest_state(
    spark: SparkSession, stream: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert each micro-batch into the current-state table keyed by ``unique_key``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(spark, batch, target, "unique_key", "received_at", merge=batch_id + 1)

    return _run(stream, merge, checkpoint, "complaints_latest_state", available_now)


def current_state(spark: SparkSession, target: str) -> DataFrame:
    """The current-state table as of the last committed micro-batch."""
    state = read_merged(spark, target, "unique_key", "received_at")
    if state is None:
        raise FileNotFoundError(f"no finished merge under {target}")
    return state.select(*complaints.COMPLAINT_COLUMNS)


# ZIP scores ---------------------------------------------------------------------------

_SCORED_COLUMNS = ["unique_key", "received_at", "incident_zip", "complaint_type"]


def _count_changes(stored: DataFrame | None, arrived: DataFrame) -> DataFrame:
    """What newest versions of requests add to and take from the counts per (ZIP, complaint type).

    Only stored requests with the key of an arrived one matter: they leave their old place, and
    the newer of both versions takes its own.
    """
    if stored is None:
        return complaints.complaint_type_counts(arrived)
    keys = arrived.select(F.col("unique_key").alias("_key"))
    touched = stored.join(keys, F.col("unique_key").eqNullSafe(F.col("_key")), "left_semi")
    now = complaints.complaint_type_counts(newest_per_key(touched.unionByName(arrived), "unique_key", "received_at"))
    before = complaints.complaint_type_counts(touched)
    return now.unionByName(before.withColumn("requests", -F.col("requests")))


def start_complaint_scores(
    spark: SparkSession, stream: DataFrame, counts_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep (ZIP, complaint type) request counts and the ZIP scores current.

    The newest version of each request is merged into a table under ``<counts_path>/requests``.
    Each micro-batch adds the count changes of its own requests to the small counts table and
    rewrites the scores table (one row per ZIP) from it, under ``<counts_path>/scores``.
    """
    requests_path = f"{counts_path}/requests"

    def apply(batch: DataFrame, batch_id: int) -> None:
        base = read_version(spark, counts_path, _base_version(batch_id))
        stored = read_merged(spark, requests_path, "unique_key", "received_at", upto=batch_id) if batch_id else None
        if batch_id and stored is None:
            raise FileNotFoundError(f"no requests of earlier batches under {requests_path}; start anew with an empty checkpoint")
        merge_latest(spark, batch, requests_path, "unique_key", "received_at", merge=batch_id + 1)
        changes = _count_changes(stored, read_updates(spark, requests_path, batch_id + 1))
        merged = changes if base is None else base.unionByName(changes)
        totals = (
            merged.groupBy("zip_code", "complaint_type")
            .agg(F.sum("requests").cast("bigint").alias("requests"))
            .where(F.col("requests") != 0)
        )
        totals.write.mode("overwrite").parquet(version_path(counts_path, batch_id + 1))
        stored_counts = spark.read.parquet(version_path(counts_path, batch_id + 1))
        complaints.complaint_scores(stored_counts).write.mode("overwrite").parquet(
            version_path(f"{counts_path}/scores", batch_id + 1)
        )

    return _run(stream.select(*_SCORED_COLUMNS), apply, checkpoint, "complaint_scores", available_now)


def current_scores(spark: SparkSession, counts_path: str) -> DataFrame:
    """The scores table as of the last committed micro-batch."""
    scores_path = f"{counts_path}/scores"
    versions = committed_versions(spark, scores_path)
    return spark.read.parquet(version_path(scores_path, versions[-1]))


# Daily noise counts -------------------------------------------------------------------


def start_daily_noise_counts(
    spark: SparkSession, stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Count on-time noise requests per (ZIP, day), keeping state only for days still open.

    Per micro-batch: the newest created_date seen so far (``progress``) and the
    open (ZIP, day, request) sets are read from the previous version; rows are
    judged late against the newest created_date received strictly earlier;
    days that can no longer receive an on-time row are closed, their counts
    written to ``closed/batch=<id>``, and dropped from the open state.
    """
    rows = stream.select("unique_key", "created_date", "received_at", "incident_zip", "complaint_type")
    progress_path = f"{out_path}/progress"
    open_path = f"{out_path}/open"
    closed_path = f"{out_path}/closed"

    def process(batch: DataFrame, batch_id: int) -> None:
        base = _base_version(batch_id)
        prev_max = None  # newest created_date so far, in epoch microseconds
        if base is not None:
            prev_max = spark.read.parquet(version_path(progress_path, base)).first()["max_created_us"]
        carried = F.timestamp_micros(F.lit(prev_max)) if prev_max is not None else None
        kept = noise.on_time_noise(batch, carried)
        open_prev = read_version(spark, open_path, base)
        open_now = (kept if open_prev is None else open_prev.unionByName(kept)).distinct()
        batch_max = batch.agg(F.max(F.unix_micros("created_date"))).first()[0]
        newest = max([t for t in (prev_max, batch_max) if t is not None], default=None)
        if newest is not None:
            cutoff = F.timestamp_micros(F.lit(newest)) - F.expr(f"INTERVAL {noise.LATENESS}")
            # The UTC instant at which the day ends, whatever the session time zone.
            day_end = F.timestamp_micros((F.unix_date("day") + 1).cast("bigint") * F.lit(86_400_000_000))
            closed = day_end <= cutoff
        else:
            closed = F.lit(False)
        open_now = open_now.withColumn("_closed", closed).persist()
        (
            open_now.where("_closed")
            .groupBy("zip_code", "day")
            .agg(F.count_distinct("unique_key").alias("noise_requests"))
            .withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(closed_path)
        )
        open_now.where(~F.col("_closed")).drop("_closed").write.mode("overwrite").parquet(
            version_path(open_path, batch_id + 1)
        )
        open_now.unpersist()
        spark.createDataFrame([(newest,)], "max_created_us bigint").write.mode("overwrite").parquet(
            version_path(progress_path, batch_id + 1)
        )

    return _run(rows, process, checkpoint, "daily_noise_counts", available_now)


def current_daily_noise_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Closed days' counts plus the counts of days still open."""
    progress = committed_versions(spark, f"{out_path}/progress")
    open_rows = spark.read.parquet(version_path(f"{out_path}/open", progress[-1]))
    open_counts = open_rows.groupBy("zip_code", "day").agg(F.count_distinct("unique_key").alias("noise_requests"))
    parts = [open_counts]
    try:
        closed = spark.read.schema("zip_code string, day date, noise_requests long, batch long").parquet(f"{out_path}/closed")
        parts.append(closed.where(F.col("batch") < progress[-1]).drop("batch"))
    except Exception as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
