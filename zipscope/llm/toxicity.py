"""Toxicity scores from fuzzy lexicon matches and the words around them.

A lexicon of words and word beginnings is learned from labelled documents. Its trie,
intersected with Levenshtein automata, becomes one automaton that reads a word once and
tells the best term within the allowed number of edits. Matches inside quotation marks
are counted apart from others, and a small logistic model weighs the counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipscope.llm.logistic import fit_logistic, predict
from zipscope.llm.tables import map_batches, stored
from zipscope.llm.tokens import bounded

_WORD = re.compile(r"[^\W_]+")
_OPEN, _CLOSE = tuple("\"'“‘«„‹"), re.compile("[\"'”’»“›][.,;:!?]*$")
#: Words to either side in which a quotation must open and close, and that make up a window.
_NEAR = 12
#: Shortest word beginning that can be a term, and the longest that is tried.
_STEM = (4, 7)


class LexiconAutomaton:
    """Levenshtein automata of all words meeting the trie of a lexicon, made deterministic as words are read.

    A state is a set of (trie node, edits so far). Terms ending in ``*`` accept any ending.
    Words shorter than ``fuzzy_from`` characters must match exactly.
    """

    def __init__(self, terms: list[str], edits: int = 1, fuzzy_from: int = 5):
        self.edits, self.fuzzy_from = edits, fuzzy_from
        self.children: list[dict[str, int]] = [{}]
        self.whole: set[int] = set()
        self.stems: set[int] = set()
        for term in terms:
            node = 0
            for c in term.rstrip("*"):
                node = self.children[node].setdefault(c, len(self.children))
                if node == len(self.children):
                    self.children.append({})
            (self.stems if term.endswith("*") else self.whole).add(node)
        self.states: list[frozenset[tuple[int, int]]] = []
        self.numbers: dict[frozenset[tuple[int, int]], int] = {}
        self.steps: list[dict[str, int]] = []
        self.ends: list[int] = []  # fewest edits of a whole term that ends here, or -1
        self.begun: list[int] = []  # fewest edits of a word beginning that ends here, or -1
        self.dead = self._number(frozenset())
        self.start = self._number(self._closed({(0, 0)}))

    def _closed(self, state: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """With letters of a term left out, as far as edits allow; of equal nodes the fewest edits."""
        best: dict[int, int] = {}
        todo = sorted(state, key=lambda x: x[1])
        while todo:
            node, edits = todo.pop(0)
            if edits < best.get(node, self.edits + 1):
                best[node] = edits
                todo += [(n, edits + 1) for n in self.children[node].values()]
        return frozenset(best.items())

    def _number(self, state: frozenset[tuple[int, int]]) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
            self.ends.append(min((e for n, e in state if n in self.whole), default=-1))
            # The edits of a beginning may not be letters left out at its end.
            self.begun.append(min((e for n, e in state if n in self.stems), default=-1))
        return self.numbers[state]

    def _step(self, state: int, c: str) -> int:
        after: set[tuple[int, int]] = set()
        for node, edits in self.states[state]:
            after.add((node, edits + 1))
            for letter, child in self.children[node].items():
                after.add((child, edits + (letter != c)))
        self.steps[state][c] = found = self._number(self._closed({x for x in after if x[1] <= self.edits}))
        return found

    def match(self, word: str) -> int:
        """Fewest edits to a term: -1 if none is near enough. Beginnings only match without edits."""
        state, steps, begun, dead = self.start, self.steps, self.begun, self.dead
        for c in word:
            found = steps[state].get(c)
            state = self._step(state, c) if found is None else found
            if state == dead:
                return -1
            if begun[state] == 0:
                return 0
        edits = self.ends[state]
        return edits if edits <= 0 or len(word) >= self.fuzzy_from else -1


def _chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct space-separated chunks of a text column, their numbers in text order, and where each text begins."""
    texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), "\n", " ")
    parts = pc.split_pattern(texts, " ")
    flat = parts.flatten().dictionary_encode()
    offsets = parts.offsets.to_numpy()
    return flat.dictionary, flat.indices.to_numpy(), offsets - offsets[0]


#: Exact matches, fuzzy matches, quoted matches, most matches in a window, matches per 100 words.
N_FEATURES = 5


def features(texts: pa.Array, lexicon: LexiconAutomaton) -> np.ndarray:
    """One row of context scores for each text."""
    chunks, codes, offsets = _chunks(texts)
    n = len(offsets) - 1
    kind, opens, closes = (np.zeros(len(chunks), np.int8) for _ in range(3))
    for i, chunk in enumerate(chunks.to_pylist()):
        edits = [e for w in _WORD.findall(chunk.lower()) if (e := lexicon.match(w)) >= 0]
        if edits:
            kind[i] = 1 + min(edits)
        if chunk.startswith(_OPEN):
            opens[i] = 1
        if chunk and not chunk[-1].isalnum() and _CLOSE.search(chunk):
            closes[i] = 1
    found, at = kind[codes], np.arange(len(codes))
    hits = np.flatnonzero(found)
    text = np.searchsorted(offsets, hits, "right") - 1
    out = np.zeros((n, N_FEATURES))
    if len(hits):
        opened, closed = (np.maximum.accumulate(np.where(x[codes] > 0, at, -1)) for x in (opens, closes))
        closing = np.minimum.accumulate(np.where(closes[codes] > 0, at, len(codes) + _NEAR)[::-1])[::-1]
        before = np.where(hits > 0, closed[hits - 1], -1)
        quoted = (opened[hits] >= np.maximum(offsets[text], hits - _NEAR)) & (before <= opened[hits]) & (closing[hits] < np.minimum(offsets[text + 1], hits + _NEAR))
        for k, own in enumerate(((found[hits] == 1) & ~quoted, (found[hits] > 1) & ~quoted, quoted)):
            out[:, k] = np.bincount(text[own], minlength=n)
        plain, of = hits[~quoted], text[~quoted]
        until = np.minimum(np.searchsorted(plain, plain + _NEAR), np.searchsorted(of, of, "right"))
        np.maximum.at(out[:, 3], of, until - np.arange(len(plain)))
        out[:, 4] = 100 * (out[:, 0] + out[:, 1]) / np.maximum(np.diff(offsets), 1)
    return np.log1p(out)


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon terms and the logistic weights of the context scores; the last weight is the constant."""

    terms: tuple[str, ...]
    weights: np.ndarray

    def scores(self, texts: pa.Array, lexicon: LexiconAutomaton) -> np.ndarray:
        return predict(features(texts, lexicon), self.weights)


def _terms(word: str) -> Iterator[str]:
    yield word
    for n in range(_STEM[0], min(_STEM[1], len(word)) + 1):
        yield word[:n] + "*"


def learn_lexicon(sample: DataFrame, min_docs: int = 4, lift: float = 12.0) -> tuple[str, ...]:
    """Words and beginnings that mark toxic documents of ``sample`` (text, toxic).

    A term needs ``min_docs`` toxic documents and must be ``lift`` times as frequent in toxic
    documents as in others. Beginnings that a shorter chosen one covers are left out. Whole words
    stay beside their beginnings, as only they match with edits.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                words = set(_WORD.findall((text.as_py() or "").lower()))
                seen[label].update({t for w in words if len(w) >= 3 for t in _terms(w)})
        both = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_pydict({"term": pa.array(both, pa.string()), "clean": pa.array([seen[0][t] for t in both], pa.int64()), "toxic": pa.array([seen[1][t] for t in both], pa.int64())})

    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    counts = map_batches(sample.select("text", "toxic"), count, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ratio = (F.col("toxic") / F.lit(n.get(1, 0) + 1)) / ((F.col("clean") + 0.5) / F.lit(n.get(0, 0) + 1))
    found = counts.where((F.col("toxic") >= min_docs) & (ratio >= lift)).select("term").collect()
    chosen: list[str] = []
    stems: set[str] = set()
    for term in sorted((r["term"] for r in found), key=lambda t: (len(t.rstrip("*")), t)):
        bare = term.rstrip("*")
        if term == bare:
            chosen.append(term)
        elif not any(bare[:k] in stems for k in range(_STEM[0], len(bare) + 1)):
            chosen.append(term)
            stems.add(bare)
    return tuple(chosen)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample_rows: int = 4000) -> ToxicityModel:
    """Learn lexicon and weights from at most ``sample_rows`` labelled documents of each class.

    Two thirds of the sample give the lexicon, the rest the weights, so that weights are
    learned on documents whose words the lexicon has not seen.
    """
    wanted = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1)).dropna().distinct()
    draw = F.xxhash64(F.col("id"), F.lit(7))
    picked = None
    for label in (0, 1):
        own = wanted.where(F.col("toxic") == label).orderBy(draw).limit(sample_rows)
        picked = own if picked is None else picked.unionByName(own)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = stored(rows.join(F.broadcast(picked), "id").select("text", "toxic", (F.pmod(draw, F.lit(3)) > 0).alias("for_terms")), "toxicity-sample")
    terms = learn_lexicon(sample.where("for_terms"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = LexiconAutomaton(list(terms))
        for batch in batches:
            x = features(batch.column(0), lexicon)
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), batch.column(1)], names=["x", "toxic"])

    table = map_batches(sample.where("not for_terms").select("text", "toxic"), measure, "x array<double>, toxic int").collect()
    if not table:
        return ToxicityModel(terms, np.array([0.0] * N_FEATURES + [-3.0]))
    return ToxicityModel(terms, fit_logistic(np.array([r["x"] for r in table]), np.array([r["toxic"] for r in table], float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: id, score from 0 to 1, and predicted (1 from ``threshold`` on).

    Null texts count as empty; a text without matches gets the model's lowest score.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = LexiconAutomaton(list(model.terms))
        for batch in batches:
            for first, texts in bounded(batch.column(1)):
                s = model.scores(texts, lexicon)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(s), pa.array((s >= threshold).astype(np.int32))], names=["id", "score", "predicted"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, score, f"id {id_type}, score double, predicted int").withColumnRenamed("id", id_col)
