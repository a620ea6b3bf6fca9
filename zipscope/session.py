"""Session helpers: a tuned local session for tests and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Folders chosen for local sessions that had no checkpoint folder configured,
# keyed by the SparkContext they belong to.
_LOCAL_WORK_DIRS: dict[int, str] = {}
_SHIPPED: set[str] = set()


def local_session(cores: int = 8, app_name: str = "zipscope", shuffle_partitions: int | None = None) -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs are tuned for.

    Adaptive execution stays on so that shuffle partitions coalesce, skewed join
    partitions split and small join sides become broadcasts only after their real
    size is known. The web UI is off.
    """
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that Python tasks can import it.

    A package that itself came as an archive (``--py-files``) is there already.
    """
    context, root = spark.sparkContext, Path(__file__).resolve().parent
    if context.applicationId in _SHIPPED or not root.is_dir():
        return
    archive = Path(tempfile.mkdtemp(prefix="zipscope-package-")) / "zipscope-package.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for file in root.rglob("*.py"):
            out.write(file, file.relative_to(root.parent))
    context.addPyFile(str(archive))
    _SHIPPED.add(context.applicationId)


def work_dir(spark: SparkSession) -> str:
    """Folder for tables and checkpoints that every executor can reach.

    Uses the cluster's ``spark.checkpoint.dir`` (or a checkpoint folder set on the
    context). Only a local session without one gets a fresh private folder, which
    also becomes its checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    key = id(sc._jsc)
    if key in _LOCAL_WORK_DIRS:
        return _LOCAL_WORK_DIRS[key]
    current = sc.getCheckpointDir()
    if current:
        _LOCAL_WORK_DIRS[key] = current.rstrip("/")
        return _LOCAL_WORK_DIRS[key]
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="zipscope-run-")
    sc.setCheckpointDir(os.path.join(folder, "checkpoints"))
    _LOCAL_WORK_DIRS[key] = folder
    return folder


def dataset_key(input_dir: str) -> str:
    """A readable, stable folder name for an input dataset (its last folder name plus a hash)."""
    clean = input_dir.rstrip("/")
    tail = re.sub(r"[^A-Za-z0-9._-]", "_", os.path.basename(clean))[:40] or "input"
    return f"{tail}-{hashlib.sha1(clean.encode()).hexdigest()[:10]}"


def table_dir(spark: SparkSession, name: str, input_dir: str | None = None) -> str:
    """Location of a published table inside the work folder, kept apart per input dataset."""
    scope = dataset_key(input_dir) if input_dir else "default"
    return f"{work_dir(spark)}/tables/{scope}/{name}"


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used for small intermediates that several later steps read (the forecast
    panel, the ZIP profile): they are computed once and survive lost executors.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
