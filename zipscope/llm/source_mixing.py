"""Mixing documents of several, possibly overlapping sources to target sizes.

Documents with the same sources form one pattern. A min-cost flow over patterns and sources
decides how many words each pattern gives: every word given costs more the more often its
document is repeated, so nothing is taken twice while single copies still help. Documents of
a pattern are then drawn by a seeded key. Only sums by pattern and a few hundred rows around
the last one drawn of each reach the driver, so patterns (combinations of sources that occur)
may be many thousands, but not as many as documents.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipscope.llm.tables import stored

Source = str | None

#: Documents around the last one drawn whose sizes decide exactly what fits.
_NEAR = 256
_KEY_BITS = 62
#: Patterns whose plan is sent to every executor; a longer plan is joined by shuffling.
_BROADCAST_PATTERNS = 20_000


def count_words(text_col: str = "text") -> F.Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def sized_documents(docs: DataFrame, sources: F.Column, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store what mixing needs of each document: its id, size in words, pattern and seeded key.

    ``sources`` is an array of source names; null is a source like any other, and a document
    without sources is never drawn. Rows equal in id and text share a key: all of them are drawn
    or none.
    """
    pattern = F.to_json(F.array_sort(F.array_distinct(sources)))
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 64 - _KEY_BITS)
    return stored(docs.select(F.col(id_col).alias("id"), count_words(text_col).alias("size"), F.coalesce(pattern, F.lit("[]")).alias("pattern"), key.alias("key")), "sized-documents")


def pattern_sizes(sized: DataFrame) -> dict[str, tuple[int, int]]:
    """Words and documents of each pattern."""
    return {r["pattern"]: (r["words"], r["n"]) for r in sized.groupBy("pattern").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")).collect()}


def source_sizes(patterns: Mapping[str, tuple[int, int]]) -> dict[Source, int]:
    """Words of each source, by name in code-point order with null last; overlaps count in each."""
    sizes: dict[Source, int] = defaultdict(int)
    for pattern, (words, _) in patterns.items():
        for source in json.loads(pattern):
            sizes[source] += words
    return {s: sizes[s] for s in sorted(sizes, key=lambda s: (s is None, s or ""))}


def source_targets(sizes: Mapping[Source, int], weights: Mapping[Source, float], total: float, most_copies: int = 3) -> dict[Source, float]:
    """Share ``total`` words by weight; no source gets more than ``most_copies`` times its size.

    What a source can't take is shared again by weight among the others, until all of it is
    dealt or every source is full.
    """
    targets: dict[Source, float] = {}
    left, open_ = float(total), {s for s in sizes if weights[s] > 0}
    while open_:
        unit = left / sum(weights[s] for s in sorted(open_, key=repr))
        full = {s for s in open_ if unit * weights[s] >= most_copies * sizes[s]}
        if not full:
            targets |= {s: unit * weights[s] for s in open_}
            break
        targets |= {s: float(most_copies * sizes[s]) for s in full}
        left -= sum(most_copies * sizes[s] for s in full)
        open_ -= full
    return {s: targets.get(s, 0.0) for s in sizes}


def route(words: Mapping[str, int], quotas: Mapping[Source, int], most_copies: int) -> dict[str, int]:
    """Words that each pattern gives in a min-cost flow that fills as much of the quotas as it can.

    The cost of a word depends only on which copy of its document it belongs to, and rises from
    copy to copy. Shortest paths therefore use up one copy after the other: the flow is the
    cheapest if it is the largest possible before a further copy is opened.
    """
    members = {p: json.loads(p) for p in words}
    given: dict[Source, dict[str, int]] = {s: {} for s in quotas}
    room, spare = dict(quotas), dict.fromkeys(words, 0)
    for _ in range(most_copies):
        for pattern, n in words.items():
            spare[pattern] += n
        while True:
            # Breadth first from patterns with spare words to a source with room; a source passes on by releasing a pattern.
            came: dict[tuple, tuple | None] = {("p", p): None for p in words if spare[p]}
            queue, end = deque(came), None
            while queue and end is None:
                kind, name = node = queue.popleft()
                following = (("s", s) for s in members[name]) if kind == "p" else (("p", p) for p, n in given[name].items() if n)
                for other in following:
                    if other not in came:
                        came[other] = node
                        queue.append(other)
                        if other[0] == "s" and room.get(other[1], 0):
                            end = other
                            break
            if end is None:
                break
            path = [end]
            while came[path[-1]] is not None:
                path.append(came[path[-1]])
            released = [(s[1], p[1]) for p, s in zip(path[1:], path[2:]) if p[0] == "p"]
            amount = min(room[end[1]], spare[path[-1][1]], *(given[s][p] for s, p in released))
            room[end[1]] -= amount
            spare[path[-1][1]] -= amount
            for s, p in released:
                given[s][p] -= amount
            for s, p in zip(path, path[1:]):
                if s[0] == "s":
                    given[s[1]][p[1]] = given[s[1]].get(p[1], 0) + amount
    return {p: sum(g.get(p, 0) for g in given.values()) for p in words}


def _fitting(rows: list[tuple[int, int]], rest: int, copies: int) -> list[int]:
    """Keys to draw: in key order while they fit, then larger ones first into what is left.

    Where a document is too large for what is left, others are repeated, up to ``copies`` times.
    """
    chosen, k = [], 0
    rows = sorted(rows)
    while k < len(rows) and rows[k][1] <= rest:
        chosen.append(rows[k][0])
        rest -= rows[k][1]
        k += 1
    again = sorted(rows, key=lambda r: (-r[1], r[0]))
    for further in [sorted(rows[k:], key=lambda r: (-r[1], r[0])), *[again] * (copies - 1)]:
        for key, size in further:
            if 0 < size <= rest and chosen.count(key) < copies:
                chosen.append(key)
                rest -= size
    return chosen


def _with_plan(sized: DataFrame, rows: list[tuple], columns: str) -> DataFrame:
    plan = sized.sparkSession.createDataFrame(rows, f"pattern string, {columns}")
    return sized.join(F.broadcast(plan) if len(rows) <= _BROADCAST_PATTERNS else plan, "pattern", "left")


def draw_documents(sized: DataFrame, patterns: Mapping[str, tuple[int, int]], wanted: Mapping[str, int], most_copies: int) -> DataFrame:
    """Adds ``taken`` to each document: the words drawn of it, a multiple of its size.

    Each pattern gives its wanted words up to the few that no document fits into. All of its
    documents are drawn as often as they fit as a whole, and a seeded part of them once more.
    Documents are drawn whole, so a pattern with one very long document may stay below.
    """
    copies = {p: wanted[p] // words if words else 0 for p, (words, _) in patterns.items()}
    # Open range of keys of each pattern: first key, bits of its width, documents, words still wanted.
    ranges = {p: (0, _KEY_BITS, n, wanted[p] % words) for p, (words, n) in patterns.items() if words and wanted[p] % words}
    while large := {p: r for p, r in ranges.items() if r[2] > _NEAR and r[1]}:
        finer = {p: max(bits - max(1, min(10, (n // _NEAR).bit_length())), 0) for p, (_, bits, n, _) in large.items()}
        open_rows = _with_plan(sized, [(p, low, low + (1 << bits) - 1, finer[p]) for p, (low, bits, _, _) in large.items()], "low long, high long, finer int")
        open_rows = open_rows.where("key between low and high").groupBy("pattern", F.expr("shiftright(key - low, finer)").alias("slot"))
        slots = defaultdict(list)
        for r in open_rows.agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")).collect():
            slots[r["pattern"]].append((r["slot"], r["words"], r["n"]))
        for p, (low, _, _, rest) in large.items():
            for slot, words, n in sorted(slots[p]):
                if words > rest:
                    break
                rest -= words
            ranges[p] = (low + (slot << finer[p]), finer[p], n, rest)
    near = _with_plan(sized, [(p, low, low + (1 << bits) - 1) for p, (low, bits, _, _) in ranges.items()], "low long, high long").where("key between low and high")
    around = defaultdict(list)
    for r in near.groupBy("pattern", "key").agg(F.sum("size").alias("size")).collect() if ranges else []:
        around[r["pattern"]].append((r["key"], r["size"]))
    plan = [(p, copies[p], ranges[p][0] if p in ranges else 0, _fitting(around[p], ranges[p][3], most_copies - copies[p]) if p in ranges else []) for p in patterns]
    extra = F.when(F.col("key") < F.col("below"), 1).otherwise(F.size("chosen") - F.size(F.array_remove("chosen", F.col("key"))))
    drawn = _with_plan(sized, plan, "copies long, below long, chosen array<long>")
    return drawn.select("id", "size", "pattern", (F.col("size") * (F.col("copies") + extra)).alias("taken"))


def mix_sources(sized: DataFrame, patterns: Mapping[str, tuple[int, int]], targets: Mapping[Source, float], most_copies: int = 3) -> DataFrame:
    """Draw from stored ``sized_documents`` so that each source gives about its target words.

    Columns: id, size, pattern (its sources as JSON) and taken. No document is taken more than
    ``most_copies`` times. Null texts have size 0; an empty table gives no rows.
    """
    wanted = route({p: words for p, (words, _) in patterns.items()}, {s: round(t) for s, t in targets.items()}, most_copies)
    return draw_documents(sized, patterns, wanted, most_copies)


def with_source_targets(mixed: DataFrame, patterns: Mapping[str, tuple[int, int]], sizes: Mapping[Source, int], targets: Mapping[Source, float]) -> DataFrame:
    """Adds ``source_size`` and ``target`` of each document's source, or the sums over its sources."""
    rows = [(p, sum(sizes[s] for s in json.loads(p)), float(sum(targets[s] for s in json.loads(p)))) for p in patterns]
    return _with_plan(mixed, rows, "source_size long, target double")
