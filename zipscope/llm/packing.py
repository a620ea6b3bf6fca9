"""Best-fit packing of token sequences, planned over the histogram of lengths.

The plan never sees documents: best-fit runs over (length, count) pairs, so its work is
bounded by the sequence length and not by the corpus. Documents then take the planned
slots by their rank among the pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipscope.llm import tokens
from zipscope.llm.tables import map_batches, stored

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, size: int, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Encode texts, end each with ``end_id`` and cut those above ``size`` ids into pieces.

    Columns: doc_id, piece, start, length, ids_crc32, the ids if asked for, and the piece's
    ``part`` and ``place`` among the pieces of its length there. Null texts count as empty.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, met = tokens.encoder(shipped.value), TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for first, texts in tokens.bounded(batch.column(1)):
                ids, sizes = encoder.encode(texts)
                ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
                sizes = sizes + 1
                counts = -(-sizes // size)
                row = np.repeat(np.arange(len(sizes)), counts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = piece * size
                length = np.minimum(size, sizes[row] - start)
                begin = (np.cumsum(sizes) - sizes)[row] + start
                own = [ids[a : a + n] for a, n in zip(begin.tolist(), length.tolist())]
                order = np.argsort(length, kind="stable")
                ranked = length[order]
                place = np.empty(len(row), np.int64)
                place[order] = met[ranked] + np.arange(len(row)) - np.searchsorted(ranked, ranked)
                met += np.bincount(length, minlength=size + 1)
                columns = {"doc_id": batch.column(0).slice(first, len(texts)).take(pa.array(row)), "piece": pa.array(piece.astype(np.int32)), "start": start, "length": length, "ids_crc32": pa.array([zlib.crc32(x.tobytes()) for x in own], pa.int64())}
                if with_ids:
                    columns["ids"] = pa.array([x.astype(np.int64) for x in own], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict(columns | {"part": pa.array(np.full(len(row), part, np.int32)), "place": place})

    return map_batches(docs.select(F.col(id_col).cast("long"), text_col), cut, _PIECES + ", ids array<long>" * with_ids + ", part int, place long")


def plan_slots(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit over counts, longest first: (length, first rank, first sequence, pieces per sequence, offset).

    Sequences that look alike are kept as one run, so a step places up to a whole run of
    pieces. Entries of one length are in order of rank; each holds until the next begins.
    """
    plan, sequences = [], 0
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> (first sequence, how many)
    rooms = 0  # bit r is set while sequences with room r are open
    for length in sorted((n for n in counts if counts[n]), reverse=True):
        left, rank = counts[length], 0
        while left:
            fits = rooms >> length
            if fits:
                room = length + (fits & -fits).bit_length() - 1
                first, many = open_runs[room].pop()
                if not open_runs[room]:
                    rooms ^= 1 << room
            else:
                room, first, many = size, sequences, -(-left // (size // length))
                sequences += many
            each = min(room // length, left)
            used = min(many, left // each)
            plan.append((length, rank, first, each, size - room))
            for rest, at, n in ((room - each * length, first, used), (room, first + used, many - used)):
                if rest and n:
                    open_runs[rest].append((at, n))
                    rooms |= 1 << rest
            rank += used * each
            left -= used * each
    return plan


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Give each stored piece its sequence and its offset there: adds sequence_id and offset.

    ``pieces`` comes from ``token_pieces`` and must be stored, as parts and places have to
    stay as they are. An empty table stays empty.
    """
    spark = pieces.sparkSession
    parts = stored(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``size`` rows
    plan = np.array(plan_slots(counts, size), np.int64).reshape(-1, 5)
    plan = spark.sparkContext.broadcast(plan[np.lexsort((plan[:, 1], plan[:, 0]))])
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    ranked = pieces.join(bases, ["part", "length"]).withColumn("rank", F.col("base") + F.col("place"))
    kept = [c for c in pieces.columns if c not in ("part", "place")]
    schema = ranked.select(*kept).schema.add("sequence_id", "long").add("offset", "long")

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = plan.value
        bounds = {int(n): (int(a), int(b)) for n, a, b in zip(*(lambda u, i: (u, i, [*i[1:], len(slots)]))(*np.unique(slots[:, 0], return_index=True)))}
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            entry = np.empty(len(rank), np.int64)
            order = np.argsort(length, kind="stable")
            values, firsts = np.unique(length[order], return_index=True)
            for n, own in zip(values.tolist(), np.split(order, firsts[1:]) if len(values) else []):
                a, b = bounds[n]
                entry[own] = a + np.searchsorted(slots[a:b, 1], rank[own], "right") - 1
            _, first_rank, sequence, each, offset = slots[entry].T
            nth = rank - first_rank
            columns = [batch.column(c) for c in kept] + [pa.array(sequence + nth // each), pa.array(offset + nth % each * length)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "sequence_id", "offset"])

    return map_batches(ranked, take, schema)


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, size: int, with_ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences of at most ``size`` tokens as best-fit finds."""
    return pack(stored(token_pieces(docs, tokenizer_json, end_id, size, with_ids=with_ids), "token-pieces"), size)
