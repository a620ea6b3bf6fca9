"""Compression of vectors to short codes, one byte for each part of a vector.

Each part has a codebook of entries, fitted by rounds of assigning and averaging in whole
numbers, so that results are the same on any cluster. The nearest entry is found with bit
masks: coordinates are sorted in each dimension, and every place in that order has a mask of
the entries before it. Two places cut out the entries within a radius, the masks of all
dimensions are intersected, and only entries left in all of them are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipscope.llm.tables import map_batches, stored

_LANES = np.uint64(1) << np.arange(64, dtype=np.uint64)


class SlicedCodebook:
    """Entries of one codebook, sliced by dimension."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.order = order[:, 0] if order.shape[1] else order
        self.sorted = np.take_along_axis(entries, order, axis=0).T.copy()
        n, width = entries.shape
        bits = np.zeros((width, n + 1, -(-n // 64)), np.uint64)
        for d in range(width):
            bits[d, np.arange(1, n + 1), order[:, d] // 64] = _LANES[order[:, d] % 64]
        self.prefixes = np.bitwise_or.accumulate(bits, axis=1)
        self.all = self.prefixes[0, -1] if width else np.bitwise_or.reduce(_LANES[:n])[None]

    def candidates(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Masks of the entries that lie within ``radius`` of each point in every dimension."""
        masks = np.tile(self.all, (len(points), 1))
        for d, (coordinates, prefixes) in enumerate(zip(self.sorted, self.prefixes)):
            low = np.searchsorted(coordinates, points[:, d] - radius, "left")
            high = np.searchsorted(coordinates, points[:, d] + radius, "right")
            masks &= prefixes[high] ^ prefixes[low]
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each point's nearest entry, the lowest of equally near ones, and the squared distance.

        The distance to any entry bounds that of the nearest; the one next to the point in the
        first dimension gives the radius.
        """
        if not self.entries.shape[1] or not len(points):
            return np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        guess = self.order[np.minimum(np.searchsorted(self.sorted[0], points[:, 0]), len(self.entries) - 1)]
        bound = ((points - self.entries[guess]) ** 2).sum(axis=1)
        masks = self.candidates(points, np.sqrt(bound).astype(np.int64) + 1)
        flags = np.unpackbits(masks.astype("<u8").view(np.uint8), axis=1, bitorder="little")
        point, entry = np.nonzero(flags)
        distances = ((points[point] - self.entries[entry]) ** 2).sum(axis=1)
        firsts = np.searchsorted(point, np.arange(len(points)))
        least = np.minimum.reduceat(distances, firsts)
        hits = np.flatnonzero(distances == least[point])
        return entry[hits[np.searchsorted(point[hits], np.arange(len(points)))]], least


def whole_vectors(vectors: DataFrame, parts: int = 8, scale: int = 4096, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = ("label",)) -> DataFrame:
    """Store vectors in whole numbers, floor(``scale`` * component), as bytes.

    Vectors that are null or hold null or non-finite components are dropped, and so are those
    of another length than the one with the smallest id. Zeros fill a length up to a multiple of
    ``parts``. Components whose squared distances could pass 64 bits are cut to the largest that
    can't (beyond 32,000 for 64 components at the default scale). Columns: id, the kept ones, whole.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            values = lists.flatten()
            numbers = pc.fill_null(values.cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(lengths)), lengths)
            good = lists.is_valid().to_numpy(zero_copy_only=False) & (np.bincount(row[~np.isfinite(numbers)], minlength=len(lengths)) == 0)
            widths = -(-lengths // parts) * parts
            starts = np.cumsum(widths) - widths
            limit = np.sqrt(2.0**62 / np.maximum(widths, 8)) // 2
            whole = np.zeros(int(widths.sum()), "<i4")
            place = starts[row] + np.arange(len(row)) - (np.cumsum(lengths) - lengths)[row]
            with np.errstate(over="ignore", invalid="ignore"):
                scaled = np.clip(np.floor(np.nan_to_num(numbers) * scale), -limit[row], limit[row])
            whole[place] = scaled.astype("<i4")
            raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(np.append(starts, widths.sum()) * 4), pa.py_buffer(whole)])
            out = batch.set_column(batch.schema.get_field_index("vector"), "whole", raw.cast(pa.binary()))
            yield out.filter(pa.array(good))

    rows = vectors.select(F.col(id_col).alias("id"), *keep, F.col(vector_col).alias("vector"))
    kept = rows.drop("vector").schema.add("whole", "binary")
    whole = stored(map_batches(rows, convert, kept), "whole-vectors")
    first = whole.orderBy(F.asc_nulls_last("id"), "whole").select(F.length("whole")).first()
    return whole.where(F.length("whole") == first[0]) if first else whole


def _points(batch: pa.RecordBatch, codebooks: np.ndarray) -> np.ndarray:
    """Vectors of a batch as (vector, part, position within the part)."""
    column = batch.column("whole").cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(column.buffers()[2] or b"", "<i4")[ends[0] // 4 : ends[-1] // 4]
    return whole.astype(np.int64).reshape(len(column), codebooks.shape[0], codebooks.shape[2])


def _averaged(whole: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with each entry replaced by the floored mean of the parts nearest to it; others stay."""
    parts, n, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, n, width), np.int64), np.zeros((parts, n), np.int64)
        books = [SlicedCodebook(c) for c in codebooks]
        for batch in batches:
            points = _points(batch, codebooks)
            for p, book in enumerate(books):
                entry, _ = book.nearest(points[:, p])
                np.add.at(sums[p], entry, points[:, p])
                counts[p] += np.bincount(entry, minlength=n)
        place = np.arange(sums.size)
        yield pa.RecordBatch.from_pydict({"place": place, "total": sums.ravel(), "n": np.repeat(counts.ravel(), width)})

    totals = map_batches(whole.select("whole"), add, "place long, total long, n long").groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    out = codebooks.copy()
    for r in totals.where("n > 0").collect():  # one row for each number in the codebooks
        out.flat[r["place"]] = r["total"] // r["n"]
    return out


def fit_codebooks(whole: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks as (part, entry, position), fitted on all stored ``whole_vectors``.

    They begin as the parts of the ``entries`` vectors with the smallest ids. Fewer vectors give
    fewer entries, none give empty codebooks.
    """
    seeds = whole.orderBy(F.asc_nulls_last("id"), "whole").select("whole").limit(entries).collect()
    if not seeds:
        return np.zeros((parts, 0, 0), np.int64)
    codebooks = np.stack([np.frombuffer(r["whole"], "<i4").astype(np.int64).reshape(parts, -1) for r in seeds], axis=1)
    for _ in range(rounds if codebooks.size else 0):
        codebooks = _averaged(whole, codebooks)
    return codebooks


def encode_vectors(whole: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Adds ``code``, two hex digits for the nearest entry of each part, and ``error``, the sum of squared distances; drops ``whole``."""
    parts, n, _ = codebooks.shape
    if n > 256:
        raise ValueError("a code has one byte for each part, so a codebook holds up to 256 entries")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [SlicedCodebook(c) for c in codebooks]
        for batch in batches:
            points = _points(batch, codebooks)
            found = [book.nearest(points[:, p]) for p, book in enumerate(books)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            out = batch.drop_columns("whole")
            out = out.append_column("code", pa.array([c.tobytes().hex() for c in codes], pa.string()))
            yield out.append_column("error", pa.array(sum(d for _, d in found), pa.int64()))

    return map_batches(whole, encode, whole.drop("whole").schema.add("code", "string").add("error", "long"))


def codebooks_digest(codebooks: np.ndarray) -> str:
    """Checksum of all numbers in the codebooks by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def with_group_error(encoded: DataFrame, group_col: str = "label") -> DataFrame:
    """Adds ``group_error``: the errors of all rows that share a value of ``group_col``, nulls together.

    ``encoded`` must be stored. The sums are stored too, so that Spark knows their size when it plans the join.
    """
    sums = stored(encoded.groupBy(F.col(group_col).alias("_group")).agg(F.sum("error").alias("group_error")), "group-errors")
    return encoded.join(sums, encoded[group_col].eqNullSafe(sums["_group"]), "left").drop("_group")
