"""Tables merged by key, kept as parts of growing size.

A merge writes the newest row per key of its updates as one part. Then neighbouring parts that
are not much larger than what is newer are put together, as often as that holds. The parts of a
table thus grow from the newest to the oldest: their number follows the logarithm of the merges,
and a row is rewritten as rarely. A part's folder, ``m<first merge>-<last merge>-<attempt>``, tells
which merges it covers. Folders are only ever added, so a stopped or repeated merge does no harm
and readers never see half-written rows.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipscope.sources.sinks import hadoop_folder

_PART = re.compile(r"^m(\d{10})-(\d{10})-[0-9a-f]{32}$")


class Part(NamedTuple):
    """Stored rows of the merges ``first`` to ``last``."""

    first: int
    last: int
    path: str


def newest_per_key(rows: DataFrame, key: str, order_col: str) -> DataFrame:
    """The row with the greatest ``order_col`` per key (equal key and order value are copies)."""
    others = [c for c in rows.columns if c != key]
    return rows.groupBy(key).agg(F.max_by(F.struct(*others), order_col).alias("_row")).select(key, "_row.*")


def _written_parts(spark: SparkSession, path: str) -> Iterator[Part]:
    """Every finished part, also those that others contain; the newest first, then the longest."""
    fs, folder, jvm = hadoop_folder(spark, path)
    found = [(m, str(s.getPath())) for s in (fs.listStatus(folder) if fs.exists(folder) else []) if (m := _PART.match(s.getPath().getName()))]
    parts = sorted((Part(int(m[1]), int(m[2]), p) for m, p in found), key=lambda p: (-p.last, p.first))
    return (part for part in parts if fs.exists(jvm.org.apache.hadoop.fs.Path(part.path, "_SUCCESS")))


def merged_parts(spark: SparkSession, path: str, upto: int | None = None) -> list[Part]:
    """Parts that make up the table after merge ``upto`` (default: the last), the newest first."""
    chain: list[Part] = []
    for part in _written_parts(spark, path):
        wanted = chain[-1].first - 1 if chain else upto
        if wanted is None or part.last <= wanted:
            chain.append(part)
    return chain


def read_updates(spark: SparkSession, path: str, merge: int) -> DataFrame:
    """The newest row per key among the updates of one merge."""
    return spark.read.parquet(next(part.path for part in _written_parts(spark, path) if part.first == part.last == merge))


def read_merged(spark: SparkSession, path: str, key: str, order_col: str, upto: int | None = None) -> DataFrame | None:
    """The table after merge ``upto`` (default: the last); None before the first."""
    parts = merged_parts(spark, path, upto)
    if not parts:
        return None
    rows = spark.read.parquet(*[p.path for p in parts])
    return rows if len(parts) == 1 else newest_per_key(rows, key, order_col)


def merge_latest(spark: SparkSession, updates: DataFrame, path: str, key: str, order_col: str, merge: int | None = None, growth: float = 2.0) -> None:
    """Upsert ``updates`` into the table at ``path``, keeping the newest row per key.

    ``merge`` numbers the merges of a stream from 1; one that is stored already is skipped, so a
    repeated batch changes nothing. By default the number follows the last one. A part joins the
    newer ones once it holds at most ``growth`` times their bytes.
    """
    fs, _, jvm = hadoop_folder(spark, path)
    before = merged_parts(spark, path, None if merge is None else merge)
    if merge is not None and before and before[0].last == merge:
        return
    merge = merge or (before[0].last + 1 if before else 1)
    store = lambda rows, first: newest_per_key(rows, key, order_col).write.parquet(f"{path.rstrip('/')}/m{first:010d}-{merge:010d}-{uuid.uuid4().hex}")
    size = lambda part: fs.getContentSummary(jvm.org.apache.hadoop.fs.Path(part.path)).getLength()
    store(updates, merge)
    together, *older = merged_parts(spark, path, merge)
    newer, total = [together], size(together)
    for part in older:
        own = size(part)
        if own > growth * total:
            break
        newer.append(part)
        total += own
    if len(newer) > 1:
        store(spark.read.parquet(*[p.path for p in newer]), newer[-1].first)
