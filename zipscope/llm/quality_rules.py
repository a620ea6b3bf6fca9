"""Document quality rules as a short-circuit cascade.

Each rule rejects a text or lets it pass. A sample of the corpus gives every rule's cost
and the share that it rejects; rules then run in order of rejections per cost, and a text
leaves at its first rejection. Cost is counted in steps, not in time, so that reruns agree.
The order changes the work, never the verdict.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipscope.llm.tables import map_batches

_SEPARATORS = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"


class Page:
    """One text with measures that rules share; each is computed when first asked for.

    ``steps`` estimates the work done so far: about one for each character that is copied, and as
    many for other items as they take longer than that.
    """

    def __init__(self, text: str | None):
        self.text = text or ""
        self.steps = 1

    @cached_property
    def raw(self) -> bytes:
        self.steps += len(self.text)
        return self.text.encode("utf-8", "surrogatepass")

    @cached_property
    def words(self) -> list[bytes]:
        self.steps += 10 * len(self.raw)
        return self.raw.split()  # on ASCII white space only

    @cached_property
    def counts(self) -> np.ndarray:
        """How often each byte occurs."""
        self.steps += 4 * len(self.raw)
        return np.bincount(np.frombuffer(self.raw, np.uint8), minlength=256)

    def count(self, characters: str) -> int:
        """Occurrences of any of some ASCII characters."""
        return int(self.counts[list(characters.encode())].sum())

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - self.count(_SEPARATORS)

    @cached_property
    def symbols(self) -> int:
        return self.count(_SYMBOLS)

    @cached_property
    def lines(self) -> list[str]:
        self.steps += 2 * len(self.text)
        return [x for x in self.text.split("\n") if x.strip(_SEPARATORS)]

    @cached_property
    def duplicate_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words within any window of three words that occurs twice or more."""
        words = self.words
        self.steps += 200 * len(words)
        if len(words) < 4:
            return 0
        windows = list(zip(words, words[1:], words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        numbers: dict[tuple, int] = {}
        each = np.fromiter((numbers.setdefault(w, len(numbers)) for w in windows), np.int64, len(windows))
        hit = np.bincount(each)[each] > 1
        covered = np.zeros(len(words), bool)
        for k in range(3):
            covered[k : k + len(hit)] |= hit
        return int(covered.sum())


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` is true for a page that has to go."""

    name: str
    rejects: Callable[[Page], bool]


#: Limits follow widely used filters for web text.
RULES = (
    Rule("few_words", lambda p: len(p.words) < 50),
    Rule("repeated_windows", lambda p: 100 * p.repeated_words > 50 * len(p.words)),
    Rule("many_symbols", lambda p: 10 * p.symbols > len(p.words)),
    Rule("duplicate_lines", lambda p: 10 * p.duplicate_lines > 3 * len(p.lines)),
    Rule("odd_word_length", lambda p: not 3 * len(p.words) <= p.word_chars <= 12 * len(p.words)),
    Rule("mostly_capitals", lambda p: 2 * p.count(ascii_uppercase) > p.word_chars),
)


def rule_gains(texts: Iterable[str | None], rules: tuple[Rule, ...] = RULES) -> list[tuple[str, int, int]]:
    """(rule, rejected texts, steps) of every rule, each on its own."""
    rejected, steps = Counter(), Counter()
    for text in texts:
        for rule in rules:
            page = Page(text)
            rejected[rule.name] += rule.rejects(page)
            steps[rule.name] += page.steps
    return [(rule.name, rejected[rule.name], steps[rule.name]) for rule in rules]


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 400, id_col: str = "doc_id", text_col: str = "text") -> list[Rule]:
    """Rules by rejections per step, the best first; ties keep their order.

    About ``sample_rows`` texts, drawn by a hash of their ids, are judged where they lie; only sums
    reach the driver.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gains = rule_gains((t.as_py() for t in batch.column(0)), rules)
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*gains), (pa.string(), pa.int64(), pa.int64()))], names=["rule", "rejected", "steps"])

    sample = docs.where(F.pmod(F.xxhash64(id_col), F.lit(max(1, docs.count() // sample_rows))) == 0).select(text_col)
    sums = map_batches(sample, judge, "rule string, rejected long, steps long").groupBy("rule").agg(F.sum("rejected").alias("rejected"), F.sum("steps").alias("steps"))
    gain = {r["rule"]: r["rejected"] / r["steps"] for r in sums.collect()}
    return sorted(rules, key=lambda rule: -gain.get(rule.name, 0))


def keep_good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` that pass every rule, with all columns; a text is looked at up to its first rejection only.

    Null and empty texts are rejected.
    """
    order = order_rules(docs, rules, sample_rows, id_col, text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = (Page(t.as_py()) for t in batch.column(text_col))
            yield batch.filter(pa.array([not any(r.rejects(page) for r in order) for page in pages], pa.bool_()))

    return map_batches(docs, keep, docs.schema)


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge every whole text; one row per row of ``docs``.

    Columns: the id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    (``few_words`` or ``repeated_windows``), kept and rejected_by (the first rule that rejected,
    null for kept texts). Null texts count as empty and fail. About ``sample_rows`` texts set the
    order of the rules, and thus which of several reasons is given, but no verdict. All measures
    are wanted here; ``keep_good_documents`` saves those that a rejected text does not need.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    order = order_rules(docs, rules, sample_rows, id_col, text_col)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                page = Page(value.as_py())
                by = next((r.name for r in order if r.rejects(page)), None)
                n = len(page.words)
                rows.append((n, page.word_chars, page.symbols, page.duplicate_lines, page.repeated_words, n < 50 or 100 * page.repeated_words > 50 * n, by is None, by))
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.string()]
            columns = [pa.array(x, k) for x, k in zip(zip(*rows) if rows else [[]] * 8, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by"])

    schema = f"id {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, rejected_by string"
    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), judge, schema).withColumnRenamed("id", id_col)
