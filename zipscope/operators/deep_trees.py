"""The lower levels of deep regression trees, grown where their rows are.

Spark's random forest sends the split of every tree node to the driver. That is little for the
first levels, but deep trees have nearly as many nodes as rows. So Spark's forest grows the
first ``TOP_LEVELS`` levels; below that, the rows of each leaf are brought together and split
further in their task, by the same rules: a bootstrap sample, a third of the features drawn for
each node, up to 32 bins for each feature and the split that takes away most variance. Rows to
score fall through the same splits with weight 0, so no deep tree is ever stored or sent.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.feature import QuantileDiscretizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipscope.session import ship_package

TOP_LEVELS = 10
BINS = 33  # 32 and one for values that are not numbers
ENTRIES_PER_GROUP = 200_000  # rows times trees that one task splits at once; a leaf stays whole
KEYS = ["zip_code", "sale_year"]

# Chances of being drawn at most 0, 1, 2, ... times in a bootstrap sample (Poisson with mean 1).
_DRAWS = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 12)]))


def _scrambled(x: np.ndarray) -> np.ndarray:
    """Random-looking 64-bit numbers that depend on ``x`` only."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _drawn_features(names: np.ndarray, features: int) -> np.ndarray:
    """A third of the features for each node; a node's name fixes its draw."""
    lots = _scrambled(names[:, None] + np.arange(1, features + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return lots.argsort(axis=1)[:, : -(-features // 3)]


def split_leaves(
    leaf: np.ndarray, names: np.ndarray, bins: np.ndarray, label: np.ndarray, weight: np.ndarray, levels: int
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Split leaves for up to ``levels`` levels.

    ``leaf`` numbers each row's leaf and ``names`` has a 64-bit name for each leaf. Returns each row's
    predicted label, and for every level the rows' leaf, feature and gain of the splits made.
    """
    mean = np.bincount(leaf, weight * label, len(names)) / np.bincount(leaf, weight, len(names))
    value, gains = mean[leaf], []
    rows, node, origin = np.arange(len(leaf)), leaf, np.arange(len(names))
    for _ in range(levels):
        count = len(names)
        w, y = weight[rows], label[rows]
        off = w * (y - value[rows])
        total = np.bincount(node, w, count)[:, None]
        drawn = _drawn_features(names, bins.shape[1])
        best = 1e-12 * np.bincount(node, w * y * y, count)  # less is rounding
        feature, last_left = np.full(count, -1), np.zeros(count, dtype=int)
        for choice in drawn.T:
            cell = node * BINS + bins[rows, choice[node]]
            left = np.bincount(cell, w, count * BINS).reshape(count, BINS).cumsum(axis=1)
            moved = np.bincount(cell, off, count * BINS).reshape(count, BINS).cumsum(axis=1)
            both = (left > 0) & (left < total)
            gain = np.divide(moved**2 * total, left * (total - left), out=np.zeros_like(left), where=both)
            at = gain.argmax(axis=1)
            most = gain[np.arange(count), at]
            better = most > best
            best, feature, last_left = np.where(better, most, best), np.where(better, choice, feature), np.where(better, at, last_left)
        split = feature >= 0
        if not split.any():
            break
        gains.append((origin[split], feature[split], best[split]))
        going = split[node]
        rows, node = rows[going], node[going]
        right = bins[rows, feature[node]] > last_left[node]
        node = 2 * (np.cumsum(split) - 1)[node] + right
        names = _scrambled(np.repeat(names[split], 2) * np.uint64(2) + np.tile(np.array([0, 1], dtype=np.uint64), int(split.sum())))
        origin = np.repeat(origin[split], 2)
        w = weight[rows]
        value[rows] = (np.bincount(node, w * label[rows], len(names)) / np.bincount(node, w, len(names)))[node]
    return value, gains


def _grow(entries: pd.DataFrame, levels: int, seed: int, wanted: str) -> pd.DataFrame:
    """Predictions of the rows to score, or the gain of each feature, for the leaves of one group."""
    learned = entries["draw"].notna().to_numpy()
    weight = np.where(learned, np.searchsorted(_DRAWS, entries["draw"].fillna(0).to_numpy()), 0).astype(float)
    tree = entries["tree"].to_numpy()
    found, leaf = np.unique(tree.astype(np.uint64) << np.uint64(32) | entries["leaf"].to_numpy().astype(np.uint64), return_inverse=True)
    missed = np.bincount(leaf, weight, len(found)) == 0  # a leaf of which the sample has no row counts each once
    weight = np.where(missed[leaf] & learned, 1.0, weight)
    bins = entries.filter(like="bin_").to_numpy(np.int8)
    label = entries["label"].where(learned, 0.0).to_numpy(float)
    value, gains = split_leaves(leaf, _scrambled(found + np.uint64(seed % 2**32)), bins, label, weight, levels)
    if wanted == "predictions":
        return entries[[*KEYS, "tree"]].assign(value=value)[~learned]
    parts = [pd.DataFrame({"tree": (found[at] >> np.uint64(32)).astype(np.int32), "feature": f, "gain": g}) for at, f, g in gains]
    return pd.concat([pd.DataFrame({"tree": [], "feature": [], "gain": []}), *parts]).groupby(["tree", "feature"], as_index=False).sum()


def _leaves(model: PipelineModel, rows: DataFrame, *more: str) -> DataFrame:
    """One row for each row and tree, with the leaf it falls in."""
    assembler, top = model.stages
    placed = top.transform(assembler.transform(rows), {top.leafCol: "leaves"})
    leaves = placed.select(*KEYS, "label", *more, F.posexplode(vector_to_array("leaves")).alias("tree", "leaf"))
    return leaves.withColumn("leaf", F.col("leaf").cast("int"))


def _grown(model: PipelineModel, train: DataFrame, scored: DataFrame | None, levels: int, seed: int, wanted: str, schema: str) -> DataFrame:
    ship_package(train.sparkSession)
    names = model.stages[0].getInputCols()
    binned = [f"bin_{k}" for k in range(len(names))]
    cut = QuantileDiscretizer(numBuckets=BINS - 1, inputCols=names, outputCols=binned, handleInvalid="keep").fit(train)
    draw = F.pmod(F.xxhash64(F.lit(seed), "tree", *KEYS), F.lit(2**32)) / 2.0**32
    entries = _leaves(model, cut.transform(train), *binned).withColumn("draw", draw)
    if scored is not None:
        entries = entries.unionByName(_leaves(model, cut.transform(scored), *binned).withColumn("draw", F.lit(None).cast("double")))
    size = (train.count() + (scored.count() if scored is not None else 0)) * model.stages[1].getNumTrees
    group = F.pmod(F.xxhash64("tree", "leaf"), F.lit(-(-size // ENTRIES_PER_GROUP)))
    entries = entries.select(*KEYS, "label", "tree", "leaf", "draw", *[F.col(b).cast("tinyint").alias(b) for b in binned])

    def grow(group: pd.DataFrame) -> pd.DataFrame:
        return _grow(group, levels, seed, wanted)

    return entries.groupBy(group.alias("group")).applyInPandas(grow, schema)


def predict(model: PipelineModel, train: DataFrame, rows: DataFrame, levels: int, seed: int, trees: tuple[int, ...]) -> DataFrame:
    """``rows`` with a column ``trees_<n>`` for each n in ``trees``: the mean of the first n trees.

    ``model`` has the top levels, learned from ``train``; ``levels`` more are grown below them.
    Both tables have one row for each ZIP and year.
    """
    types = dict(rows.select(*KEYS).dtypes)
    schema = ", ".join(f"{k} {types[k]}" for k in KEYS) + ", tree int, value double"
    values = _grown(model, train, rows, levels, seed, "predictions", schema)
    means = values.groupBy(*[F.col(k).alias(f"of_{k}") for k in KEYS]).agg(
        *[F.avg(F.when(F.col("tree") < n, F.col("value"))).alias(f"trees_{n}") for n in trees]
    )
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in KEYS]
    return rows.join(means, same, "left").drop(*[f"of_{k}" for k in KEYS])


def importances(model: PipelineModel, train: DataFrame, levels: int, seed: int) -> list[float]:
    """Each feature's share in the variance taken away, over all levels, averaged over the trees."""
    top = model.stages[1]
    spread = F.var_pop("label") * F.count("label")
    left = _leaves(model, train).groupBy("tree", "leaf").agg(spread.alias("spread")).groupBy("tree").agg(F.sum("spread").alias("spread"))
    whole, left = train.agg(spread).first()[0], {r["tree"]: r["spread"] for r in left.collect()}
    gains = np.array([tree.featureImportances.toArray() * max(0.0, whole - left[k]) for k, tree in enumerate(top.trees)])
    lower = _grown(model, train, None, levels, seed, "gains", "tree int, feature int, gain double")
    for r in lower.groupBy("tree", "feature").agg(F.sum("gain").alias("gain")).collect():
        gains[r["tree"], r["feature"]] += r["gain"]
    totals = gains.sum(axis=1, keepdims=True)
    shares = np.divide(gains, totals, out=np.zeros_like(gains), where=totals > 0).sum(axis=0)
    return (shares / shares.sum() if shares.sum() > 0 else shares).tolist()
