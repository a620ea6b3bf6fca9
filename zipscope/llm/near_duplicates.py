"""Near duplicates: a similarity join of texts on their word shingles.

Texts with the same shingles become one entry. MinHash bands bring similar entries
together; candidates lose MinHash comparisons step by step as soon as it is improbable
that they reach the threshold (Bayesian pruning), and the rest are compared exactly.

A band that many entries share is not expanded into pairs. Its entries are compared block by
block. A block verifies all its candidates itself and gives out the number of links of each
entry, and of the links only as many as it takes to join the entries, fewer than there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zipscope.llm.tables import map_batches, stored
from zipscope.llm.tokens import bounded
from zipscope.llm.words import shingle_sets
from zipscope.session import ship_package

#: MinHash values per band, and bands. At a similarity of 0.8 a pair shares no band once in 300,000 times.
_ROWS, _BANDS = 5, 32
#: MinHash values in all, the ones in bands included, and after how many of them pairs are judged.
_VALUES = 256
_STEPS = (32, 64, 128, 256)
#: A band with more entries than this is crowded: blocks compare its entries.
_CROWD = 16
#: Entries of one band in a slice, and bytes of their shingles; two slices are compared in one block.
_SLICE_ROWS, _SLICE_BYTES = 1000, 32 << 20
_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(1, 2**63, _VALUES, np.uint64) | np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, _VALUES, np.uint64)


def least_matches(compared: int, share: float, tolerance: float) -> int:
    """Fewest matches among ``compared`` values with which a true share of ``share`` or more stays probable.

    With a uniform prior, the posterior probability of that share after m matches is the
    binomial probability of at most m successes in ``compared`` + 1 trials.
    """
    total = 0.0
    for m in range(compared + 1):
        total += math.comb(compared + 1, m) * share**m * (1 - share) ** (compared + 1 - m)
        if total >= tolerance:
            return m
    return compared


def minhash(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty set of 64-bit hashes. Only bands need all bits; comparisons use the last byte."""
    best = np.full(_VALUES, np.iinfo(np.uint32).max, np.uint32)
    for k in range(0, len(shingles), 512):  # a long text needs no large table
        mixed = (shingles[k : k + 512, None] * _FACTORS + _SHIFTS) >> np.uint64(32)
        np.minimum(best, mixed.min(axis=0).astype(np.uint32), out=best)
    return best


def _described(docs: DataFrame, id_col: str, text_col: str, size: int, keep: bool) -> DataFrame:
    """Each row's number and id, and its entry: key of the shingle set (null without words), MinHash values, and bands."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.arange(_BANDS, dtype=np.uint32)[:, None]
        for batch in batches:
            for first, texts in bounded(batch.column(1), 2 << 20):
                rows = []
                for shingles in shingle_sets(texts, size):
                    if not len(shingles):
                        rows.append((None,) * 3)
                        continue
                    values = minhash(shingles)
                    bands = [xxhash.xxh3_64_intdigest(b.tobytes()) for b in np.hstack([marks, values[: _BANDS * _ROWS].reshape(_BANDS, _ROWS)])]
                    rows.append((xxhash.xxh3_128_digest(shingles.tobytes()), values.astype(np.uint8).tobytes(), np.array(bands, np.uint64).view(np.int64)))
                kinds = [pa.binary(), pa.binary(), pa.list_(pa.int64())]
                columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), *(c.slice(first, len(texts)) for c in batch.columns[2:]), *columns], names=names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"), *[F.struct(*docs.columns).alias("kept")] * keep)
    schema = rows.drop("text").schema
    for field in StructType.fromDDL("key binary, values binary, bands array<long>"):
        schema.add(field)
    names = schema.names
    return map_batches(rows, describe, schema)


def _judge(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray, least: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of rows (a, b) outlast the comparison step by step, and their matches."""
    alive, matches, done = np.arange(len(a)), np.zeros(len(a), np.int64), 0
    for n, fewest in zip(_STEPS, least):
        matches[alive] += (left[a[alive], done:n] == right[b[alive], done:n]).sum(axis=1)
        alive, done = alive[matches[alive] >= fewest], n
    return alive, matches[alive]


def _rows(values: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(-1, _VALUES)


def _probable(pairs: DataFrame, entries: DataFrame, least: list[int]) -> DataFrame:
    """Pairs (a, b) that outlast the comparison of MinHash values."""
    values = entries.select("key", "values")
    both = pairs.join(values.toDF("a", "left"), "a").join(values.toDF("b", "right"), "b").select("a", "b", "left", "right")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = np.arange(batch.num_rows)
            alive, _ = _judge(_rows(batch.column(2)), _rows(batch.column(3)), same, same, least)
            yield batch.select(["a", "b"]).take(pa.array(alive))

    return map_batches(both, compare, "a binary, b binary")


def _similarity(x: np.ndarray, y: np.ndarray) -> float:
    """Jaccard similarity of two sorted sets."""
    shared = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
    return shared / (len(x) + len(y) - shared)


def _links_in_crowds(crowded: DataFrame, threshold: float, least: list[int]) -> tuple[DataFrame, DataFrame]:
    """Links of all similar entries that share a crowded band: their number per entry, and enough links to join them.

    ``crowded`` has band, key, crowded (all crowded bands of the entry), values and shingles. The
    entries of a band are dealt to slices, and any two slices meet in one block.
    """
    slices = crowded.groupBy("band").agg(F.ceil(F.greatest(F.count(F.lit(1)) / _SLICE_ROWS, F.sum(F.length("shingles")) / _SLICE_BYTES)).alias("slices"))
    dealt = crowded.join(slices, "band").withColumn("own", F.pmod(F.xxhash64("key"), F.col("slices"))).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    dealt = dealt.select("band", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), (F.col("own") <= F.col("other")).alias("left"), "key", "crowded", "values", "shingles")

    def compare(block: pa.Table) -> pa.Table:
        keys, values, band = block["key"].to_pylist(), _rows(block["values"]), block["band"][0].as_py()
        # The smallest crowded band that a pair shares judges it. Each row marks its smaller ones.
        smaller = [[x for x in own if x < band] for own in block["crowded"].to_pylist()]
        numbers = {x: k for k, x in enumerate({x for own in smaller for x in own})}
        earlier = np.full((len(keys), _BANDS), -1)
        for i, own in enumerate(smaller):
            earlier[i, : len(own)] = [numbers[x] for x in own]
        sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in block["shingles"]]
        sizes = np.array([len(x) for x in sets])
        codes = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32), np.cumsum(sizes)[:-1])
        held, judged = np.zeros(1 + max(int(c.max()) for c in codes), bool), np.zeros(len(numbers) + 1, bool)
        left, inner = block["left"].to_numpy(), block["first"][0].as_py() == block["second"][0].as_py()
        others = np.arange(len(left)) if inner else np.flatnonzero(~left)
        groups, degree, joining = np.arange(len(keys)), np.zeros(len(keys), np.int64), []
        for i in np.flatnonzero(left):
            own = earlier[i][earlier[i] >= 0]
            judged[own] = True
            b = others[others > i] if inner else others
            b = b[~judged[earlier[b]].any(axis=1)]  # the last mark, which -1 reads, is never set
            judged[own] = False
            b = b[_judge(values, values, np.full(len(b), i), b, least)[0]]
            held[codes[i]] = True
            shared = np.array([np.count_nonzero(held[codes[j]]) for j in b], np.int64)
            held[codes[i]] = False
            b = b[shared / (sizes[i] + sizes[b] - shared) >= threshold]
            degree[i] += len(b)
            degree[b] += 1
            met, at = np.unique(groups[b], return_index=True)
            at = at[met != groups[i]]
            if len(at):
                joining += [(keys[i], keys[j]) for j in b[at]]
                groups[np.isin(groups, groups[b[at]])] = groups[i]
        linked = np.flatnonzero(degree)
        rows = [(keys[i], None, int(degree[i])) for i in linked] + [(*sorted(pair), 0) for pair in joining]
        return pa.table([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.binary(), pa.binary(), pa.int64()))], names=["a", "b", "n"])

    ship_package(crowded.sparkSession)
    found = stored(dealt.groupBy("band", "first", "second").applyInArrow(compare, "a binary, b binary, n long"), "crowded-links")
    return found.where("b is null").select(F.col("a").alias("key"), "n"), found.where("b is not null").select("a", "b")


def _shingles(keys: DataFrame, entries: DataFrame, docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Shingle sets of some entries, cut anew from one document of each. Columns key, shingles."""
    wanted = entries.join(keys, "key", "left_semi").select(F.col("id").alias("wanted")).distinct()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi").select("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in bounded(batch.column(0), 2 << 20):
                sets = [s for s in shingle_sets(part, size) if len(s)]
                yield pa.RecordBatch.from_arrays([pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())], names=["key", "shingles"])

    sets = map_batches(rows, cut, "key binary, shingles binary").join(keys, "key", "left_semi")
    return stored(sets.dropDuplicates(["key"]), "shingle-sets")


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) whose shingle sets have a Jaccard similarity of at least ``threshold``."""
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b").select("a", "b", "left", "right")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = [_similarity(*(np.frombuffer(v.as_buffer(), np.uint64) for v in pair)) >= threshold for pair in zip(batch.column(2), batch.column(3))]
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return map_batches(both, compare, "a binary, b binary")


def connected(links: DataFrame) -> DataFrame:
    """Group of each linked key: the smallest key that links lead to. Columns key, group.

    Each round every key takes the smallest group among its neighbours' and then that group's
    own group, so chains shrink by half; a round is stored before the next reads it.
    """
    edges = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    groups = stored(edges.groupBy(F.col("a").alias("key")).agg(F.min("b").alias("group")).select("key", F.least("key", "group").alias("group")), "groups")
    while True:
        near = edges.join(groups.toDF("b", "group"), "b").groupBy(F.col("a").alias("key")).agg(F.min("group").alias("near"))
        lower = groups.join(near, "key").select("key", F.col("group").alias("old"), F.least("group", "near").alias("group"))
        jump = groups.toDF("group", "further")
        after = stored(lower.join(jump, "group").select("key", "old", F.least("group", "further").alias("group")), "groups")
        groups = after.select("key", "group")
        if after.where("group < old").isEmpty():
            return groups


def near_duplicates(docs: DataFrame, threshold: float = 0.8, size: int = 5, id_col: str = "doc_id", text_col: str = "text", keep: bool = False, tolerance: float = 1e-3) -> DataFrame:
    """Groups of documents that near-duplicate links connect; one row per row of ``docs``.

    Columns: the id; class_id, the smallest id of its group; n_links, the number of
    different texts that its text is linked to; keeper, true for one row of each group. Two texts are
    linked from a Jaccard similarity of ``threshold`` on over runs of ``size`` words. Texts with
    the same runs are copies, not links.
    Texts without words, null ones too, are groups of their own. With ``keep``, all columns of
    ``docs`` come back, and the other three in one struct, ``duplicates``. A pair is dropped
    unseen once the probability that it reaches the threshold falls below ``tolerance``; with 0
    all candidates are compared exactly.
    """
    least = [least_matches(n, threshold, tolerance) for n in _STEPS]
    rows = stored(_described(docs, id_col, text_col, size, keep), "minhash")
    entries = stored(rows.where("key is not null").select("id", "key", "values", "bands").dropDuplicates(["key"]), "minhash-entries")
    banded = entries.select("key", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(banded.join(sizes, "band"), "shared-bands")
    crowds = stored(shared.where(F.col("n") > _CROWD).groupBy("key").agg(F.collect_list("band").alias("crowded")), "crowded-bands")

    # Pairs that share a crowded band too are left to its blocks.
    few = stored(shared.where(F.col("n") <= _CROWD).join(crowds, "key", "left").select("band", "key", F.coalesce("crowded", F.array().cast("array<long>")).alias("crowded")), "small-bands")
    pairs = few.toDF("band", "a", "crowded_a").join(few.toDF("band", "b", "crowded_b"), "band").where("a < b and not arrays_overlap(crowded_a, crowded_b)").select("a", "b").distinct()
    probable = stored(_probable(pairs, entries, least), "probable-pairs")
    compared = probable.select(F.explode(F.array("a", "b")).alias("key")).unionByName(crowds.select("key")).distinct()
    sets = _shingles(compared, entries, docs, id_col, text_col, size)
    links = stored(_verified(probable, sets, threshold), "near-links")
    degree = links.select(F.explode(F.array("a", "b")).alias("key"), F.lit(1).cast("long").alias("n"))
    if not crowds.isEmpty():
        crowded = crowds.join(entries.select("key", "values"), "key").join(sets, "key").withColumn("band", F.explode("crowded"))
        counts, joining = _links_in_crowds(crowded, threshold, least)
        degree, links = degree.unionByName(counts), links.unionByName(joining)
    groups = connected(links)

    degree = degree.groupBy("key").agg(F.sum("n").alias("n_links"))
    first = rows.where("key is not null").groupBy("key").agg(F.min(F.struct("id", "row")).alias("first"))
    of = first.join(groups, "key", "left").join(degree, "key", "left").withColumn("group", F.coalesce("group", "key"))
    leading = of.groupBy("group").agg(F.min("first").alias("leading"))
    by_key = of.join(leading, "group").select("key", "leading", "n_links")
    class_id = F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("leading.id"))
    keeper = F.coalesce(F.col("row") == F.col("leading.row"), F.lit(True))
    found = rows.join(by_key, "key", "left").withColumns({"class_id": class_id, "n_links": F.coalesce("n_links", F.lit(0)), "keeper": keeper})
    if keep:
        return found.select("kept.*", F.struct("class_id", "n_links", "keeper").alias("duplicates"))
    return found.select(F.col("id").alias(id_col), "class_id", "n_links", "keeper")


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, size: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id, with all columns of ``docs``."""
    found = near_duplicates(docs, threshold, size, id_col, text_col, keep=True)
    return found.where("duplicates.keeper").select(*docs.columns)
