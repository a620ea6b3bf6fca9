"""Personal data in texts: strict patterns, extended by a skip-chain conditional random field.

Patterns find well-formed addresses and numbers. A document may repeat them in part or in
another form, where no pattern holds. Tokens that look like data are therefore nodes of a
random field, and neighbours share a potential. Tokens with the same letters and digits hang
on one node of their own, so what is known of one mention reaches all others at once, however
far they are. Loopy message passing runs over many texts together.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipscope.llm.logistic import fit_logistic
from zipscope.llm.tables import map_batches
from zipscope.llm.tokens import bounded

KINDS = ("email", "ip", "card", "phone")
_BEFORE_AT = frozenset(ascii_letters + digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DATA = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"\S+")
_NO_DIGIT = re.compile(r"[^0-9]+")
_NO_KEY = re.compile(r"[\W_]+")

Span = tuple[int, int, int]  # start, kind, end


def _luhn(number: str) -> bool:
    total = sum(map(int, number[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return total % 10 == 0


def _without_zeros(number: str) -> str:
    return number.lstrip("0")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each at sign is looked at once, so long texts take linear time."""
    at, done = text.find("@"), 0
    while at >= 0:
        first = at
        while first > done and text[first - 1] in _BEFORE_AT:
            first -= 1
        domain = _DOMAIN.match(text, at + 1) if first < at else None
        if domain:
            done = domain.end()
            yield first, done
        at = text.find("@", at + 1)


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data, leftmost and non-overlapping within a kind, ordered by start."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    if re.search("[0-9]", text):
        spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in map(_without_zeros, m[0].split(".")))]
        for kind, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
            for m in pattern.finditer(text):
                number = _NO_DIGIT.sub("", m[0])
                if least <= len(number) <= most and (kind == 3 or _luhn(number)):
                    spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def _shape(token: str) -> list[bool]:
    n = sum(map(str.isdecimal, token))
    letters = sum(map(str.isalpha, token))
    return [n > 0, letters > 0, token.count("@") == 1, token.count(".") == 3, token.count(".") in (1, 2), "+" in token, "(" in token, "-" in token, n <= 2, 3 <= n <= 4, 5 <= n <= 8, 9 <= n <= 13, n >= 14]


@dataclass
class Tokens:
    """Tokens of a text that hold a digit or an at sign."""

    spans: list[tuple[int, int]]
    shapes: np.ndarray
    keys: list[str]
    labels: np.ndarray  # 0: in no pattern span, else 1 + kind

    @classmethod
    def of(cls, text: str, found: list[Span]) -> Tokens:
        matches = [m for m in _TOKEN.finditer(text) if _DATA.search(m[0])]
        labels = np.zeros(len(matches), int)
        starts = np.array([m.start() for m in matches])
        ends = np.array([m.end() for m in matches])
        for start, kind, end in found:
            labels[np.searchsorted(ends, start, "right") : np.searchsorted(starts, end)] = 1 + kind
        return cls([m.span() for m in matches], np.array([_shape(m[0]) for m in matches], float), [_NO_KEY.sub("", m[0]).lower() for m in matches], labels)

    def edges(self, near: int = 40) -> tuple[np.ndarray, np.ndarray]:
        """Triples (a, b, type), and the labels of shared nodes, which are numbered after the tokens.

        Type 0: neighbours; 1: a token and the node of all with its letters and digits. That
        node has the most frequent label of its tokens in pattern spans, or 0.
        """
        triples = [(i - 1, i, 0) for i in range(1, len(self.spans)) if self.spans[i][0] - self.spans[i - 1][1] <= near]
        members: dict[str, list[int]] = {}
        for i, key in enumerate(self.keys):
            if len(key) >= 4:
                members.setdefault(key, []).append(i)
        shared = []
        for own in members.values():
            if len(own) > 1:
                triples += [(i, len(self.keys) + len(shared), 1) for i in own]
                known = np.bincount(self.labels[own], minlength=2)[1:]
                shared.append(1 + int(known.argmax()) if known.any() else 0)
        return np.array(triples, int).reshape(-1, 3), np.array(shared, int)


@dataclass(frozen=True)
class FieldModel:
    """Log-potentials: label by shape, label by label for neighbours and for repeated tokens, and label of a shared node."""

    shape: np.ndarray
    pairs: np.ndarray
    shared: np.ndarray

    def marginals(self, texts: list[Tokens], change: float = 1e-3, rounds: int = 200) -> list[np.ndarray]:
        """Label probabilities of the tokens of each text; pattern labels are given.

        Messages pass until none changes by more than ``change``; ``rounds`` only ends a field that swings.
        Repeats look alike, so what they tell a shared node without a given label counts once in all.
        """
        graphs = [t.edges() for t in texts]
        sizes = [len(t.keys) + len(shared) for t, (_, shared) in zip(texts, graphs)]
        firsts = np.cumsum([0, *sizes])
        unary = np.concatenate([np.concatenate([t.shapes @ self.shape[:, :-1].T + self.shape[:, -1], np.tile(self.shared, (len(shared), 1))]) for t, (_, shared) in zip(texts, graphs)])
        labels = np.concatenate([np.concatenate([t.labels, shared]) for t, (_, shared) in zip(texts, graphs)])
        given = labels > 0
        unary[given] = -12.0
        unary[given, labels[given]] = 0.0
        a, b, kind = np.concatenate([triples + [first, first, 0] for (triples, _), first in zip(graphs, firsts)]).T
        to, source = np.concatenate([b, a]), np.concatenate([a, b])
        back = np.roll(np.arange(len(to)), len(a))
        ways = [(np.flatnonzero(kind == k) + side * len(a), np.exp(self.pairs[k].T if side else self.pairs[k])) for k in range(2) for side in range(2)]
        weight = np.ones(len(to))
        weight[: len(a)][kind == 1] = 1 / np.bincount(b[kind == 1], minlength=len(unary))[b[kind == 1]]
        gather = lambda message: unary + np.stack([np.bincount(to, m, len(unary)) for m in message.T], axis=1)
        message = np.zeros((len(to), unary.shape[1]))
        for _ in range(rounds if len(to) else 0):
            known = gather(message)[source] - message[back]
            known = np.exp(known - known.max(axis=1, keepdims=True))
            sent = np.empty_like(message)
            for at, potential in ways:
                sent[at] = np.log(known[at] @ potential)
            sent = weight[:, None] * (sent - np.logaddexp.reduce(sent, axis=1, keepdims=True))
            step = 0.5 * (sent - message)
            message += step
            if np.abs(step).max() <= change:
                break
        belief = gather(message)
        p = np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))
        return [p[first : first + len(t.keys)] for t, first in zip(texts, firsts)]


def _counts(texts: list[str]) -> Counter[tuple[int, int, int]]:
    """How often labels meet, as (type of edge, label, label), and labels of shapes, as (2, bits of the shape, label)."""
    counts: Counter[tuple[int, int, int]] = Counter()
    for text in texts:
        tokens = Tokens.of(text, pattern_spans(text)) if _DATA.search(text) else None
        if tokens:
            triples, shared = tokens.edges()
            labels = np.concatenate([tokens.labels, shared])
            counts.update(zip(triples[:, 2].tolist(), labels[triples[:, 0]].tolist(), labels[triples[:, 1]].tolist()))
            bits = tokens.shapes.astype(int) @ (1 << np.arange(tokens.shapes.shape[1]))
            counts.update(zip([2] * len(bits), bits.tolist(), tokens.labels.tolist()))
    return counts


def _fitted(counts: dict[tuple[int, int, int], int]) -> FieldModel:
    """Repeated mentions in other forms are rare, so the potential of repeated tokens is smoothed towards equal labels."""
    n, width = len(KINDS) + 1, len(_shape(""))
    pairs = np.stack([np.ones((n, n)), np.ones((n, n)) + 200 * np.eye(n)])
    for (kind, a, b), times in counts.items():
        if kind < 2:
            pairs[kind, a, b] += times
    pairs = np.log(pairs / pairs.sum((1, 2), keepdims=True))
    shared = np.logaddexp.reduce(pairs[1], axis=0)
    pairs -= np.logaddexp.reduce(pairs, axis=2, keepdims=True) + np.logaddexp.reduce(pairs, axis=1, keepdims=True)
    shapes = sorted((bits, label, times) for (kind, bits, label), times in counts.items() if kind == 2)
    if not shapes:
        return FieldModel(np.zeros((n, width + 1)), pairs, shared)
    bits, y, times = np.array(shapes).T
    x = (bits[:, None] >> np.arange(width) & 1).astype(float)
    return FieldModel(np.stack([fit_logistic(x, (y == k).astype(float), times=times) for k in range(n)]), pairs, shared)


def fit_field(texts: list[str]) -> FieldModel:
    """Fit on what the patterns find in sample texts."""
    return _fitted(_counts(texts))


def _joined(text: str, spans: list[Span]) -> list[Span]:
    """Spans of one kind with only white space between them become one, as a number may be written in groups."""
    out: list[Span] = []
    for start, kind, end in spans:
        if out and out[-1][1] == kind and text[out[-1][2] : start].isspace():
            out[-1] = (out[-1][0], kind, end)
        else:
            out.append((start, kind, end))
    return out


def find_all_spans(texts: list[str], model: FieldModel, sure: float = 0.9) -> list[tuple[list[Span], list[Span]]]:
    """For each text its pattern spans, and further tokens that the field is ``sure`` about."""
    out: list[tuple[list[Span], list[Span]]] = [(pattern_spans(t) if _DATA.search(t) else [], []) for t in texts]
    tokens = {k: Tokens.of(t, out[k][0]) for k, t in enumerate(texts) if _DATA.search(t)}
    tokens = {k: t for k, t in tokens.items() if (t.labels == 0).any()}
    if tokens:
        for (k, own), p in zip(tokens.items(), model.marginals(list(tokens.values()))):
            sought = np.flatnonzero((own.labels == 0) & (p[:, 0] < 0.5) & (p.max(axis=1) >= sure))
            out[k][1].extend(_joined(texts[k], [(own.spans[i][0], int(p[i].argmax()) - 1, own.spans[i][1]) for i in sought]))
    return out


def find_spans(text: str, model: FieldModel, sure: float = 0.9) -> tuple[list[Span], list[Span]]:
    """The same for one text."""
    return find_all_spans([text], model, sure)[0]


def fit_personal_data(docs: DataFrame, text_col: str = "text") -> FieldModel:
    """Fit the field on what the patterns find in all texts. Only counts reach the driver: a few for each shape of token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[int, int, int]] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(_counts([text.as_py() or ""]))
        rows = [(*key, times) for key, times in counts.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(4)], names=["kind", "a", "b", "times"])

    counts = map_batches(docs.select(text_col), count, "kind long, a long, b long, times long").groupBy("kind", "a", "b").agg(F.sum("times").alias("times"))
    return _fitted({(r["kind"], r["a"], r["b"]): r["times"] for r in counts.collect()})


def _in_parts(texts: pa.Array, model: FieldModel) -> Iterator[tuple[list[Span], list[Span]]]:
    """Spans of each text of a column, some megabytes at a time; null counts as empty."""
    for _, part in bounded(texts, 2 << 20):
        yield from find_all_spans([t or "" for t in part.to_pylist()], model)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, model: FieldModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every whole text; one row per row of ``docs``.

    Columns: the id; n_email, n_ip, n_card, n_phone and base_sha256 for the patterns' spans; and
    spans, all as ``kind:start:end`` by start, comma-joined, in code points with exclusive ends.
    Null texts count as empty.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for base, more in _in_parts(batch.column(1), model):
                rows.append([sum(k == kind for _, k, _ in base) for kind in range(len(KINDS))] + [hashlib.sha256(_written(base).encode()).hexdigest(), _written(sorted(base + more))])
            kinds = [pa.int64()] * len(KINDS) + [pa.string()] * 2
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, find, f"id {id_type}, {', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, spans string").withColumnRenamed("id", id_col)


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span, or overlapping spans together, replaced by its kind in angle brackets."""
    out, done = [], 0
    for start, kind, end in sorted(spans):
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact_documents(docs: DataFrame, model: FieldModel, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with personal data replaced in the texts; null texts stay null."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _in_parts(batch.column(text_col), model)
            texts = [t.as_py() and redact(t.as_py(), base + more) for t, (base, more) in zip(batch.column(text_col), found)]
            k = batch.schema.get_field_index(text_col)
            yield batch.set_column(k, batch.schema.field(k), pa.array(texts, batch.schema.field(k).type))

    return map_batches(docs, clean, docs.schema)
