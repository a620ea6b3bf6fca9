"""Fill-in-the-middle training texts, arranged as piece tables.

A text is cut into prefix, middle and suffix, and the middle moves to the end, so that a
model learns to fill gaps. A document is a table of pieces, each a stretch of an immutable
buffer: the text itself or the marks. Cutting splits pieces, an arrangement permutes them,
and the inverse permutation restores the text; bytes are copied only to write a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipscope.llm.tables import map_batches
from zipscope.llm.tokens import bounded

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Order of prefix, middle, suffix (0 to 2) and their marks for prefix, suffix, middle (3 to 5) in each form.
ORDERS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}

_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


@dataclass(frozen=True)
class PieceTable:
    """A text as stretches (buffer, start, end) of immutable buffers."""

    buffers: tuple[memoryview, ...]
    pieces: tuple[tuple[int, int, int], ...]

    @classmethod
    def of(cls, *contents: memoryview | bytes) -> PieceTable:
        """One piece for each whole buffer."""
        return cls(tuple(map(memoryview, contents)), tuple((k, 0, len(c)) for k, c in enumerate(contents)))

    def cut(self, piece: int, *places: int) -> PieceTable:
        """Split a piece at ascending offsets within it."""
        buffer, start, end = self.pieces[piece]
        bounds = [start, *(start + p for p in places), end]
        parts = tuple((buffer, a, b) for a, b in zip(bounds, bounds[1:]))
        return PieceTable(self.buffers, self.pieces[:piece] + parts + self.pieces[piece + 1 :])

    def arranged(self, order: Sequence[int]) -> PieceTable:
        """The pieces that ``order`` names, in that order."""
        return PieceTable(self.buffers, tuple(self.pieces[k] for k in order))

    def restored(self, order: Sequence[int]) -> PieceTable:
        """The pieces as they were before ``arranged(order)``."""
        return self.arranged(np.argsort(order).tolist())

    def stretches(self) -> Iterator[memoryview]:
        return (self.buffers[k][a:b] for k, a, b in self.pieces)

    def content(self) -> bytes:
        return b"".join(self.stretches())

    def sha256(self) -> str:
        """Checksum of the content, which is never put together for it."""
        digest = hashlib.sha256()
        for stretch in self.stretches():
            digest.update(stretch)
        return digest.hexdigest()


def _checked(marks: Sequence[str]) -> list[bytes]:
    """Marks as bytes; none may begin within another, or a cut next to one could not be found again."""
    raw = [m.encode() for m in marks]
    if len(set(raw)) != 3 or not all(raw) or any(m[:1] in other[1:] for m in raw for other in raw):
        raise ValueError("three different marks are needed, whose first character occurs nowhere else in them")
    return raw


def arrange(text: memoryview | bytes, form: str, first: int, second: int, marks: Sequence[bytes]) -> PieceTable:
    """Cut a text at two byte offsets and put its parts in the order of a form, each after its mark."""
    return PieceTable.of(text, *marks).cut(0, first, second).arranged(ORDERS[form])


def restore(output: bytes, form: str, marks: Sequence[bytes]) -> PieceTable:
    """The text that an arranged output was made of."""
    places, at = [], 0
    for k in ORDERS[form]:
        if k > 2:
            at = output.index(marks[k - 3], at)
            places += [at, at := at + len(marks[k - 3])]
    return PieceTable.of(output).cut(0, *places[1:]).restored(ORDERS[form]).arranged(range(3))


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, memoryview, np.ndarray]:
    """The UTF-8 bytes of a text column as an array and as a buffer, and where each text begins; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = memoryview(texts.buffers()[2] or b"")[ends[0] : ends[-1]]
    return np.frombuffer(raw, np.uint8), raw, ends - ends[0]


def unit_ends(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Byte offsets where units end: words with the white space before them, and white space at the end of a text."""
    space = _SPACE[raw]
    last = np.zeros(len(raw), bool)
    last[:-1] = ~space[:-1] & space[1:]
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    return np.flatnonzero(last) + 1


def draws(seed: int, key: int | None) -> tuple[int, ...]:
    """Four 32-bit numbers that depend on the seed and a document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return tuple(int.from_bytes(digest[k : k + 4]) for k in range(0, 16, 4))


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80, marks: Sequence[str] = MARKS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Arrange ``percent`` of the texts for filling in their middle; one row per row of ``docs``.

    Of these, ``suffix_first`` percent become ``spm`` (suffix, prefix, middle), the others
    ``psm``. Cuts lie between units, words with the white space before them. Empty texts and
    texts that contain a mark stay as they are (``plain``), null counts as empty. Rows that share
    an id share their draws; a missing id draws like an empty one.

    Columns: the id, n_units, form, prefix_chars and middle_chars (code points, null if plain),
    output and output_sha256.
    """
    raw_marks = _checked(marks)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in bounded(batch.column(1)):
                raw, buffer, bounds = _bytes_of(texts)
                ends = unit_ends(raw, bounds)
                firsts = np.searchsorted(ends, bounds, "right")
                begins = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])  # code points before each byte
                ids = batch.column(0).slice(at, len(texts))
                rows = []
                for key, a, b, u, v in zip(ids.to_pylist(), bounds.tolist(), bounds[1:].tolist(), firsts.tolist(), firsts[1:].tolist()):
                    text, (h1, h2, h3, h4) = buffer[a:b], draws(seed, key)
                    if a == b or h3 % 100 >= percent or any(m in bytes(text) for m in raw_marks):
                        table, form, sizes = PieceTable.of(text), "plain", (None, None)
                    else:
                        form = "spm" if h4 % 100 < suffix_first else "psm"
                        first, second = (int(ends[u + k - 1]) if k else a for k in sorted((h1 % (v - u + 1), h2 % (v - u + 1))))
                        table = arrange(text, form, first - a, second - a, raw_marks)
                        sizes = int(begins[first] - begins[a]), int(begins[second] - begins[first])
                    rows.append((v - u, form, *sizes, table.content(), table.sha256()))
                columns = [pa.array(x, k) for x, k in zip(zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string()))]
                columns[4] = columns[4].view(pa.string())
                yield pa.RecordBatch.from_arrays([ids, *columns], names=["id", "n_units", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, n_units long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
    return map_batches(rows, build, schema).withColumnRenamed("id", id_col)


def restore_texts(arranged: DataFrame, marks: Sequence[str] = MARKS, form_col: str = "form", output_col: str = "output") -> DataFrame:
    """The same rows and columns with each arranged output turned back into its text."""
    raw_marks = _checked(marks)

    def undo(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k = batch.schema.get_field_index(output_col)
            for at, outputs in bounded(batch.column(k)):
                part = batch.slice(at, len(outputs))
                _, buffer, bounds = _bytes_of(outputs)
                texts = []
                for form, a, b in zip(part.column(form_col).to_pylist(), bounds.tolist(), bounds[1:].tolist()):
                    output = bytes(buffer[a:b])
                    texts.append(output if form == "plain" else restore(output, form, raw_marks).content())
                yield part.set_column(k, part.schema.field(k), pa.array(texts, pa.binary()).view(pa.string()))

    return map_batches(arranged, undo, arranged.schema)
