"""Find benchmark items in documents with a suffix automaton over words.

A generalised suffix automaton holds every run of words of all items. Document words
stream through it once; the automaton keeps the length of the longest run that ends at
the current word. A run of ``window`` words, or a whole shorter item, is an occurrence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zipscope.llm.tables import map_batches, stored
from zipscope.llm.words import words_of


class ItemAutomaton:
    """Generalised suffix automaton over the words of benchmark items."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: Items with a window that ends in a state, and shorter items that end there whole.
        self.owners: dict[int, set[str | None]] = {}
        self.short: dict[int, tuple[int, set[str | None]]] = {}
        self.shortest = min([window, *(len(w) for _, w in items)])
        for name, words in items:
            state = length = 0
            for word in words:
                state, length = self.step(state, length, word)
                if length >= window:
                    self.owners.setdefault(self._holding(state, window), set()).add(name)
            if len(words) < window:
                self.short.setdefault(self._holding(state, len(words)), (len(words), set()))[1].add(name)

    def _add(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for the run of ``state`` plus ``word``, parted from longer runs if needed."""
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def _holding(self, state: int, length: int) -> int:
        """The state that holds the last ``length`` words of a run that ends in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def step(self, state: int, length: int, word: bytes) -> tuple[int, int]:
        """Read a word: the new state and the length of the longest run that ends here."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        following = self.next[state].get(word)
        return (0, 0) if following is None else (following, length + 1)

    def found(self, words: list[bytes]) -> tuple[bytearray, set[str | None]]:
        """A mark for each word inside an occurrence, and the items that occur."""
        marks, items = bytearray(len(words)), set()
        following, first, shortest, state, length = self.next, self.next[0], self.shortest, 0, 0
        for i, word in enumerate(words):
            target = following[state].get(word)
            if target is not None:
                state, length = target, length + 1
            elif not state:
                continue
            elif word not in first:  # no run of items has this word
                state = length = 0
                continue
            else:
                state, length = self.step(state, length, word)
            if length >= shortest:
                self._record(i, state, length, marks, items)
        return marks, items

    def _record(self, i: int, state: int, length: int, marks: bytearray, items: set[str | None]) -> None:
        longest = 0
        if length >= self.window:
            longest = self.window
            items |= self.owners[self._holding(state, longest)]
        while self.short and state > 0:
            size, names = self.short.get(state, (0, ()))
            if 0 < size <= length:
                longest = max(longest, size)
                items.update(names)
            state = self.link[state]
        marks[i + 1 - longest : i + 1] = b"\1" * longest


def _blocks(items: DataFrame, block_words: int) -> Iterator[tuple[bool, list[tuple[str | None, list[bytes]]]]]:
    """Items in blocks of about ``block_words`` words; the last is marked. An automaton has at most two states a word."""
    total = items.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")))).first()[0] or 0
    n = max(1, -(-total // block_words))
    for k in range(n):
        part = items if n == 1 else items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == k)
        yield k == n - 1, [(r["id"], words_of(r["text"])) for r in part.collect()]


_OVERLAP = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("n_items", pa.int64()), ("items_sha256", pa.string()), ("contaminated", pa.bool_())])


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 13, coverage_percent: int = 5, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", keep: bool = False, block_words: int = 500_000) -> DataFrame:
    """Words of each document that lie inside occurrences of benchmark items.

    Returns, per row of ``docs``, its id (or with ``keep`` all its columns) and n_words, n_hit,
    n_items, items_sha256 (of the sorted item ids, comma-joined) and contaminated: some word is
    hit, and hits are at least ``coverage_percent`` of the words. With ``keep`` these come in one
    struct, ``overlap``. Null texts have no words. Repeated item ids count once; items without an
    id mark words but are not counted. A benchmark of more than ``block_words`` words is
    searched in several passes, as an automaton of 500,000 takes some 300 MB in every Python worker.
    """
    rows = docs.select(F.struct(*docs.columns if keep else [id_col]).alias("row"), F.col(text_col).alias("text"))
    found = rows.withColumns({"hits": F.lit(None).cast("binary"), "items": F.array().cast("array<string>")})
    entries = items.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).alias("text")).dropna(subset="text").distinct()
    for k, (last, block) in enumerate(_blocks(entries, block_words)):
        shipped = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(block, window))
        found = stored(found, "benchmark-hits") if k else found

        def search(batches: Iterator[pa.RecordBatch], shipped=shipped, last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for text, old, known in zip(batch.column(1), batch.column(2), batch.column(3).to_pylist()):
                    words = words_of(text.as_py())
                    marks, names = shipped.value.found(words)
                    marks = bytes(map(max, marks, old.as_py())) if old.is_valid else bytes(marks)
                    names, hit = sorted({*known, *names} - {None}), marks.count(1)
                    if last:
                        out.append((len(words), hit, len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), hit > 0 and 100 * hit >= coverage_percent * len(words)))
                    else:
                        out.append((marks if hit else None, names))
                if last:
                    yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([dict(zip(_OVERLAP.names, x)) for x in out], _OVERLAP)], names=["row", "overlap"])
                else:
                    yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([x[0] for x in out], pa.binary()), pa.array([x[1] for x in out], pa.list_(pa.string()))], names=["row", "text", "hits", "items"])

        kind = rows.select("row").schema
        found = map_batches(found, search, kind.add("overlap", StructType.fromDDL("n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")) if last else found.schema)
    return found.select("row.*", "overlap") if keep else found.select("row.*", "overlap.*")
