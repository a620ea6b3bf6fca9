"""Token ids of a corpus as flat binary files with 64-bit document offsets.

A corpus folder holds, for each part ``p`` in document order, ``<p>.ids`` (unsigned ids of
16 bits if the vocabulary fits, else 32, and nothing else), ``<p>.offsets`` (signed 64-bit: where each document starts in
the whole corpus, and the end of the last one) and ``<p>.docs`` (64-bit document ids), all
little-endian. The returned table of parts names the files and the bytes of an id; only files that it names count,
so a task that ran twice does no harm.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipscope.llm import tokens
from zipscope.llm.tables import map_batches

#: Stands for a missing document id in the binary files.
NO_ID = np.iinfo(np.int64).min
_PARTS = "part int, file string, id_bytes int, first_token long, n_docs long, n_tokens long"
#: Ids read from a file at once, besides whole documents.
_BLOCK = 8 << 20


def _place(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri)


def id_width(tokenizer_json: str, end_id: int) -> int:
    """Bytes that hold every id of a tokenizer file, and ``end_id``."""
    from tokenizers import Tokenizer

    return 2 if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) < 1 << 16 else 4


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, add ``end_id`` to each, and write the corpus in ascending id order.

    Returns the parts: part, file (path without suffix), id_bytes, first_token (ids in all
    parts before it), n_docs, n_tokens. Null texts count as empty; missing ids come first; rows
    that share an id stay next to each other. An empty table gives no parts.
    ``folder`` must be a new folder that all executors reach.
    """
    spark = docs.sparkSession
    shipped, width = spark.sparkContext.broadcast(tokenizer_json), id_width(tokenizer_json, end_id)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    # The row number splits a part in which one id is very frequent.
    ordered = rows.repartitionByRange("id", "row").sortWithinPartitions("id", "row")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(shipped.value)
        part, name = TaskContext.get().partitionId(), None
        for batch in batches:
            if not batch.num_rows:
                continue
            if name is None:
                name = f"{folder}/{part:06d}-{uuid.uuid4().hex}"
                fs, path = _place(name)
                fs.create_dir(path.rpartition("/")[0])
                out = {kind: fs.open_output_stream(f"{path}.{kind}") for kind in ("ids", "sizes", "docs")}
                n_docs = n_tokens = 0
            out["docs"].write(batch.column("id").fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
            for _, texts in tokens.bounded(batch.column("text")):
                ids, sizes = encoder.encode(texts)
                out["ids"].write(np.insert(ids, np.cumsum(sizes), end_id).astype(f"<u{width}").tobytes())
                out["sizes"].write((sizes + 1).astype("<i8").tobytes())
                n_tokens += len(ids) + len(sizes)
            n_docs += batch.num_rows
        if name is not None:
            for stream in out.values():
                stream.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [name], "id_bytes": pa.array([width], pa.int32()), "first_token": [0], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    written = map_batches(ordered, write, _PARTS).toArrow().sort_by("part").to_pandas()  # one row for each part
    written["first_token"] = written["n_tokens"].cumsum() - written["n_tokens"]
    parts = spark.createDataFrame([tuple(x.item() if hasattr(x, "item") else x for x in r) for r in written.itertuples(index=False)], _PARTS)

    def offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                fs, path = _place(row["file"])
                with fs.open_input_file(f"{path}.sizes") as f:
                    sizes = np.frombuffer(f.read(), "<i8")
                with fs.open_output_stream(f"{path}.offsets") as f:
                    f.write((row["first_token"] + np.concatenate([[0], np.cumsum(sizes)])).astype("<i8").tobytes())
            yield batch

    spread = parts.repartition(max(1, min(len(written), spark.sparkContext.defaultParallelism * 4)))
    map_batches(spread, offsets, _PARTS).write.parquet(f"{folder}/parts")
    return spark.read.schema(_PARTS).parquet(f"{folder}/parts")


def _ids_file(fs: pafs.FileSystem, path: str, width: int):
    """A function (first, last) -> ids: from a memory map where the file is local, else by ranged reads."""
    if isinstance(fs, pafs.LocalFileSystem):
        mapped = np.memmap(path, f"<u{width}", "r")
        return lambda a, b: mapped[a:b]
    source = fs.open_input_file(path)
    return lambda a, b: np.frombuffer(source.read_at((b - a) * width, a * width), f"<u{width}")


def read_token_files(parts: DataFrame, id_name: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """One row per document of a written corpus, from its files alone.

    Columns: the document id, start (ids of all documents before it), n_tokens, ids_crc32
    (of its ids as little-endian unsigned 32-bit numbers) and, if asked for, the ids themselves.
    """
    kinds = [pa.field(id_name, pa.int64()), pa.field("start", pa.int64()), pa.field("n_tokens", pa.int64()), pa.field("ids_crc32", pa.int64())]
    kinds += [pa.field("ids", pa.list_(pa.int64()))] * with_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                fs, path = _place(row["file"])
                with fs.open_input_file(f"{path}.offsets") as f:
                    offsets = np.frombuffer(f.read(), "<i8")
                with fs.open_input_file(f"{path}.docs") as f:
                    docs = np.frombuffer(f.read(), "<i8")
                ids, at = _ids_file(fs, f"{path}.ids", row["id_bytes"]), offsets - row["first_token"]
                first = 0
                while first < len(docs):
                    last = max(first + 1, int(np.searchsorted(at, at[first] + _BLOCK, "right")) - 1)
                    block = ids(int(at[first]), int(at[last])).astype("<u4")
                    cuts = (at[first : last + 1] - at[first]).tolist()
                    own = [block[a:b] for a, b in zip(cuts, cuts[1:])]
                    columns = [pa.array(docs[first:last], mask=docs[first:last] == NO_ID), pa.array(offsets[first:last]), pa.array(np.diff(cuts)), pa.array([zlib.crc32(x.tobytes()) for x in own], pa.int64())]
                    columns += [pa.array([x.astype(np.int64) for x in own], pa.list_(pa.int64()))] if with_ids else []
                    yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(kinds))
                    first = last

    ddl = f"`{id_name}` long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    n = max(1, min(parts.count(), parts.sparkSession.sparkContext.defaultParallelism * 16))
    return map_batches(parts.repartition(n), read, ddl)


def encode_corpus(spark: SparkSession, docs: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> DataFrame:
    """Write a corpus and describe its documents as read back from the files."""
    return read_token_files(write_token_files(docs, folder, tokenizer_json, end_id))
