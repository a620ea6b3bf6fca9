"""Remove passages that occur more than once in a corpus, byte by byte.

Every string of ``size`` bytes is found under its anchor: the short gram inside it with the
smallest hash. Equal strings share the anchor at the same place, so only text around equal
anchors is compared. A stretch is all neighbouring text whose strings have equal anchors, such as
a whole run of one symbol. Equal stretches are matched by their digest; of different stretches
with one anchor, one of each kind goes to a shard, whose suffix array and common prefixes tell
which of their strings repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipscope.llm.suffix_arrays import common_prefixes, suffix_array
from zipscope.llm.tables import map_batches, stored

_GRAM = 64
#: Bytes of text worked on at once; a longer text is taken in overlapping parts.
_PART = 1 << 20
#: Bytes of stretches in one suffix array.
_SHARD = 4 << 20
#: Anchors with more bytes of different stretches than this compare single strings by digest, so no task has to hold them.
_CROWD = 4 << 20
_RUNS = "array<struct<anchor:long,digest:long,start:int,strings:int,moves:int>>"


def _key(text: Column) -> Column:
    """128 bits that stand for a text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(text).alias("k0"), F.xxhash64(F.lit(1), text).alias("k1"))


def _slide(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` values in a row."""
    out, done = values, 1
    while 2 * done <= width:
        out, done = np.minimum(out[:-done], out[done:]), 2 * done
    return np.minimum(out[: len(values) - width + 1], out[width - done :]) if done < width else out


def stretches(data: bytes, size: int) -> list[tuple[int, int, int, int, int]]:
    """(anchor, digest, start, number of strings, moves) of each stretch of a text.

    ``moves`` tells how often the anchor passes to an equal gram further on; a string can only
    repeat within its own stretch if there are any.
    """
    found: list[tuple[int, int, int, int, int]] = []
    for first in range(0, max(len(data) - size + 1, 0), _PART):
        part = data[first : first + _PART + size - 1]
        grams, width = np.frombuffer(part, np.uint8).astype(np.uint64) + np.uint64(1), 1
        while width < _GRAM:
            factor = np.uint64(pow(0x100000001B3, width, 1 << 64))
            grams, width = grams[:-width] * factor + grams[width:], 2 * width
        grams = (grams ^ (grams >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        # The lowest bits hold the place, so that of equal grams the first one wins.
        placed = (grams & np.uint64(~((1 << 21) - 1) & (1 << 64) - 1)) | np.arange(len(grams), dtype=np.uint64)
        anchor = (_slide(placed, size - _GRAM + 1) & np.uint64((1 << 21) - 1)).astype(np.int64)
        moved = np.diff(anchor, prepend=-1) != 0
        starts = np.flatnonzero(np.append(True, np.diff(grams[anchor]) != 0))
        counts = np.diff(starts, append=len(anchor))
        moves = np.add.reduceat(moved, starts, dtype=np.int64) - 1
        view = memoryview(part)
        for a, start, n, m in zip(grams[anchor[starts]].view(np.int64).tolist(), starts.tolist(), counts.tolist(), moves.tolist()):
            found.append((a, xxhash.xxh3_64_intdigest(view[start : start + n + size - 1]) - (1 << 63), first + start, n, m))
    return found


def repeated_strings(pieces: list[bytes], size: int) -> list[np.ndarray]:
    """For each piece, a mark for every string of ``size`` bytes in it that also starts elsewhere in the pieces."""
    joined = np.frombuffer(b"".join(p + b"\0" for p in pieces), np.uint8).astype(np.uint16) + np.uint16(2)
    ends = np.cumsum([len(p) + 1 for p in pieces])
    joined[ends - 1] = 1  # between pieces, below every byte
    t = np.append(joined, np.uint16(0))
    before, length = common_prefixes(t, suffix_array(t))
    hit = np.flatnonzero(length >= size)
    marks = np.zeros(len(t), bool)
    marks[hit] = marks[before[hit]] = True
    return [marks[e - 1 - len(p) : max(e - size, e - 1 - len(p))] for e, p in zip(ends.tolist(), pieces)]


def _ranges(marks: np.ndarray, size: int) -> list[int]:
    """First and end byte of each run of marked strings, one after the other."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.view(np.int8), [0]])))
    edges[1::2] += size - 1
    return edges.tolist()


def _in_shards(pieces: DataFrame, size: int) -> DataFrame:
    """(anchor, digest, ranges) of the repeated bytes in stretches that differ but share an anchor."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes]] = []

        def flush() -> pa.RecordBatch:
            marks = repeated_strings([p for _, _, p in held], size)
            rows = [(a, d, r) for (a, d, _), m in zip(held, marks) if (r := _ranges(m, size))]
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.list_(pa.int32())))], names=["anchor", "digest", "ranges"])

        total = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if total >= _SHARD and row[0] != held[-1][0]:  # an anchor adds _CROWD bytes at most
                    yield flush()
                    held, total = [], 0
                held.append(row)
                total += len(row[2])
        if held:
            yield flush()

    ordered = pieces.repartition("anchor").sortWithinPartitions("anchor")
    return map_batches(ordered, search, "anchor long, digest long, ranges array<int>")


def _in_crowds(pieces: DataFrame, size: int) -> DataFrame:
    """The same for anchors with very many stretches: strings with equal digests, counted by Spark."""

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, digest, piece in zip(*(c.to_pylist() for c in batch.columns)):
                n, view = len(piece) - size + 1, memoryview(piece)
                own = [xxhash.xxh3_128_digest(view[k : k + size]) for k in range(n)]
                yield pa.RecordBatch.from_arrays([pa.array([anchor] * n), pa.array([digest] * n), pa.array(range(n), pa.int32()), pa.array(own, pa.binary())], names=["anchor", "digest", "nth", "string"])

    strings = stored(map_batches(pieces, single, "anchor long, digest long, nth int, string binary"), "crowded-strings")
    repeated = strings.groupBy("string").count().where("count > 1").select("string")
    found = strings.join(repeated, "string", "left_semi")
    return found.groupBy("anchor", "digest").agg(F.flatten(F.sort_array(F.collect_list(F.array(F.col("nth"), F.col("nth") + size)))).alias("ranges"))


def repeated_ranges(docs: DataFrame, size: int, text_col: str = "text") -> DataFrame:
    """(key, ranges): bytes of each different text covered by a string of ``size`` bytes that also starts elsewhere.

    ``ranges`` holds a list of (first, end, first, end, ...) per stretch; they may overlap.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("anchor", pa.int64()), ("digest", pa.int64()), ("start", pa.int32()), ("strings", pa.int32()), ("moves", pa.int32())]))
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                runs = [[dict(zip(("anchor", "digest", "start", "strings", "moves"), r)) for r in stretches(t.as_py(), size)] for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(runs, kind)], names=["key", "runs"])

    long_enough = docs.where(F.octet_length(text_col) >= size).select(_key(F.col(text_col)).alias("key"), F.col(text_col).cast("binary").alias("data"))
    runs = map_batches(long_enough, cut, long_enough.select("key").schema.add("runs", docs.sparkSession.createDataFrame([], f"runs {_RUNS}").schema["runs"].dataType))
    texts = runs.groupBy("key").agg(F.first("runs").alias("runs"), F.count(F.lit(1)).alias("copies"))
    each = stored(texts.select("key", "copies", F.explode("runs").alias("run")).select("key", "copies", "run.*"), "stretches")

    kinds = each.groupBy("anchor", "digest").agg(F.sum("copies").alias("n"), F.min(F.struct("key", "start", "strings", "moves")).alias("one"))
    kinds = stored(kinds, "stretch-kinds")
    shared = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("different"), F.max("one.moves").alias("moves"), F.sum(F.col("one.strings") + size - 1).alias("bytes"))
    shared = shared.where("different > 1 or moves > 0").select("anchor", "bytes")
    compared = kinds.join(shared, "anchor").groupBy("one.key").agg(F.collect_list(F.struct("anchor", "digest", "one.start", "one.strings", "bytes")).alias("wanted"))
    source = docs.where(F.octet_length(text_col) >= size).select(_key(F.col(text_col)).alias("key"), F.col(text_col).alias("text"))
    source = source.join(compared, "key").groupBy("key").agg(F.first("text").alias("text"), F.first("wanted").alias("wanted"))
    piece = F.substring(F.col("text").cast("binary"), F.col("w.start") + 1, F.col("w.strings") + size - 1)
    pieces = source.select("text", F.explode("wanted").alias("w")).select("w.anchor", "w.digest", piece.alias("piece"), "w.bytes")
    pieces = stored(pieces, "stretch-texts")
    partly = _in_shards(pieces.where(F.col("bytes") <= _CROWD).drop("bytes"), size)
    crowded = pieces.where(F.col("bytes") > _CROWD).drop("bytes")
    if not crowded.isEmpty():
        partly = partly.unionByName(_in_crowds(crowded, size))

    whole = kinds.where("n > 1").select("anchor", "digest", F.lit(None).cast("array<int>").alias("ranges"))
    partly = partly.join(whole.select("anchor", "digest"), ["anchor", "digest"], "left_anti")
    covered = each.join(stored(whole.unionByName(partly), "repeats"), ["anchor", "digest"])
    ranges = F.when(F.col("ranges").isNull(), F.array(F.col("start"), F.col("start") + F.col("strings") + size - 1)).otherwise(F.transform("ranges", lambda x: x + F.col("start")))
    return covered.select("key", ranges.alias("ranges")).groupBy("key").agg(F.collect_list("ranges").alias("ranges"))


def remove_repeats(docs: DataFrame, size: int = 400, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
    """Remove each byte covered by a string of ``size`` bytes that also starts anywhere else in the corpus.

    Returns, per row of ``docs``: the id, n_bytes, n_removed, n_spans (separate removed runs),
    kept_sha256 of the remaining bytes, and if asked for those bytes as ``kept``. Texts are judged
    as given, not by what is left; matches stay within a text; all copies lose their text. Null
    texts count as empty.
    """
    rows = docs.select(F.col(id_col).alias("id"), _key(F.col(text_col)).alias("key"), F.coalesce(text_col, F.lit("")).cast("binary").alias("data"))
    joined = rows.join(stored(repeated_ranges(docs, size, text_col), "repeated-ranges"), "key", "left").select("id", "data", "ranges")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for data, ranges in zip(batch.column(1), batch.column(2).to_pylist()):
                data, kept, done, removed, spans = data.as_py(), [], 0, 0, 0
                for a, b in sorted((r[k], r[k + 1]) for r in ranges or () for k in range(0, len(r), 2)):
                    if a > done or not spans:
                        kept.append(data[done:a])
                        spans += 1
                        done = a
                    removed += max(b - done, 0)
                    done = max(done, b)
                rest = b"".join([*kept, data[done:]])
                out.append((len(data), removed, spans, hashlib.sha256(rest).hexdigest(), *[rest] * with_text))
            kinds = [pa.int64()] * 3 + [pa.string()] + [pa.binary()] * with_text
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array([r[k] for r in out], t) for k, t in enumerate(kinds)]], names=names)

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    names = [c.split()[0] for c in schema.split(", ")]
    return map_batches(joined, remove, schema).withColumnRenamed("id", id_col)
