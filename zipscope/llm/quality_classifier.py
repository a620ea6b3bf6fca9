"""Document quality from two views that teach each other (co-training).

One classifier sees what a text is like, the other only the page's metadata. Over some
rounds each labels the unlabelled documents it is surest about for the other one. Both are
then calibrated and combined on labelled documents that neither was fitted on.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from zipscope.llm.logistic import fit_logistic, predict
from zipscope.llm.quality_rules import Page
from zipscope.llm.tables import map_batches

#: Values of a metadata column share this many indicator features.
_BUCKETS = 32


def text_features(text: str | None) -> list[float]:
    """Measures of a text; all are shares or logarithms, so length alone changes little."""
    p = Page(text)
    words, chars, lines = max(len(p.words), 1), max(p.word_chars, 1), max(len(p.lines), 1)
    capitals = p.count(ascii_uppercase)
    return [
        np.log1p(len(p.words)),
        float(len(p.words) < 50),
        min(p.word_chars / words, 30) / 10,
        min(p.symbols / words, 1),
        p.duplicate_lines / lines,
        p.repeated_words / words,
        len(set(p.words)) / words / np.log1p(words),
        capitals / chars,
        float(2 * capitals > p.count(ascii_lowercase)),
        p.count(digits) / chars,
        min(p.count("!?") / words, 1),
        min(p.count(".,;:") / words, 1),
        min(p.count("|{}[]=~^_") / words, 1),
    ]


def metadata_features(values: tuple) -> list[float]:
    """Indicators of each metadata value; a missing value has none."""
    out = np.zeros(_BUCKETS * len(values))
    for k, value in enumerate(values):
        if value is not None:
            out[k * _BUCKETS + zlib.crc32(str(value).encode("utf-8", "surrogatepass")) % _BUCKETS] = 1
    return out.tolist()


@dataclass(frozen=True)
class QualityModel:
    """Weights of both views, and of their log-odds in the combined score."""

    metadata: tuple[str, ...]
    text: np.ndarray
    page: np.ndarray
    combined: np.ndarray

    def score(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        return predict(_log_odds(text, page, self.text, self.page), self.combined)


def _log_odds(text: np.ndarray, page: np.ndarray, text_weights: np.ndarray, page_weights: np.ndarray) -> np.ndarray:
    p = np.column_stack([predict(text, text_weights), predict(page, page_weights)]).clip(1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def co_train(text: np.ndarray, page: np.ndarray, label: np.ndarray, rounds: int = 5, share: float = 0.05, sure: float = 0.95) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit both views and their combination; ``label`` is -1 for unlabelled rows.

    In each round a view hands the other at most ``share`` of the unlabelled rows, its surest
    ones, and only those with a probability of ``sure`` or more for their class.
    """
    known = np.flatnonzero(label >= 0)
    calibration, training = known[::4], np.setdiff1d(known, known[::4])
    given = [np.where(np.isin(np.arange(len(label)), training), label, -1) for _ in range(2)]
    views, pool = (text, page), np.flatnonzero(label < 0)
    for k in range(rounds + 1):
        weights = [fit_logistic(x[g >= 0], g[g >= 0].astype(float)) for x, g in zip(views, given)]
        if k == rounds or not len(pool):
            break
        handed = []
        for x, w in zip(views, weights):
            p = predict(x[pool], w)
            surest = np.argsort(-np.abs(p - 0.5), kind="stable")[: max(1, int(share * len(pool)))]
            surest = surest[np.maximum(p, 1 - p)[surest] >= sure]
            handed.append((pool[surest], (p[surest] > 0.5).astype(int)))
        for other, (rows, labels) in zip(reversed(given), handed):
            fresh = other[rows] < 0
            other[rows[fresh]] = labels[fresh]
        pool = pool[(given[0][pool] < 0) | (given[1][pool] < 0)]
    odds = _log_odds(text[calibration], page[calibration], *weights)
    return weights[0], weights[1], fit_logistic(odds, label[calibration].astype(float))


def _measured(docs: DataFrame, keep: Column, text_col: str, metadata: tuple[str, ...]) -> DataFrame:
    """``keep`` and both feature vectors of each row."""
    rows = docs.select(keep.alias("keep"), F.col(text_col).alias("text"), *[F.col(c).cast("string").alias(f"m{k}") for k, c in enumerate(metadata)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [text_features(t.as_py()) for t in batch.column(1)]
            page = [metadata_features(v) for v in zip(*(c.to_pylist() for c in batch.columns[2:]))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(text, pa.list_(pa.float64())), pa.array(page, pa.list_(pa.float64()))], names=["keep", "x", "y"])

    return map_batches(rows, measure, rows.select("keep").schema.add("x", ArrayType(DoubleType())).add("y", ArrayType(DoubleType())))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", metadata: tuple[str, ...] = ("source", "lang"), label_col: str = "quality", sample_rows: int = 6000) -> QualityModel:
    """Learn from at most ``sample_rows`` labelled documents of each class and as many unlabelled ones.

    Rows are drawn by a hash of their id. Without labels of both classes every document scores
    as good.
    """
    draw = F.xxhash64("id", F.lit(3))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(F.col("label").isin(0, 1)).dropna().distinct()
    pool = docs.select(F.col(id_col).alias("id")).dropna().orderBy(draw).limit(sample_rows).distinct().withColumn("label", F.lit(-1))
    drawn = pool.join(labels.select(F.col(id_col).alias("id")), "id", "left_anti")
    for label in (0, 1):
        drawn = drawn.unionByName(known.where(F.col("label") == label).orderBy(draw).limit(sample_rows))
    sample = docs.join(F.broadcast(drawn.select(F.struct("*").alias("drawn"))), F.col(id_col) == F.col("drawn.id"))
    rows = sorted(_measured(sample, F.col("drawn"), text_col, metadata).collect(), key=lambda r: (zlib.crc32(str(r["keep"]["id"]).encode()), r["keep"]["id"], r["x"]))
    label = np.array([r["keep"]["label"] for r in rows], int)
    text, page = (np.array([r[c] for r in rows], float) for c in "xy")
    if min((label == 0).sum(), (label == 1).sum()) < 8:
        return QualityModel(metadata, np.zeros(len(text_features("")) + 1), np.zeros(_BUCKETS * len(metadata) + 1), np.array([0.0, 0.0, 5.0]))
    return QualityModel(metadata, *co_train(text, page, label))


def score_quality(docs: DataFrame, model: QualityModel, keep: Column, text_col: str = "text") -> DataFrame:
    """``keep`` and quality_score (0 to 1, higher is better) for every row. Null texts count as empty."""
    measured = _measured(docs, keep, text_col, model.metadata)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (c.flatten().to_numpy().reshape(batch.num_rows, -1) for c in batch.columns[1:])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x, y))], names=["keep", "quality_score"])

    return map_batches(measured, score, measured.select("keep").schema.add("quality_score", "double"))


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` that score ``least`` or more, with all their columns."""
    return score_quality(docs, model, F.struct(*docs.columns), text_col).where(F.col("quality_score") >= least).select("keep.*")
