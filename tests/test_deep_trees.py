"""Deep trees: Spark grows the first levels, the tasks that hold the rows grow the others."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from zipscope.operators import deep_trees
from zipscope.operators.features import FEATURE_COLUMNS


@pytest.fixture(scope="module")
def panels(spark):
    """Made-up panels to learn from and to score: the label follows three features, with noise."""
    chance = lambda k: F.pmod(F.xxhash64("id", F.lit(k)), F.lit(10_000)) / 10_000
    rows = spark.range(6000).select(
        "id",
        F.format_string("%05d", F.col("id") + 10_000).alias("zip_code"),
        F.lit(2015).alias("sale_year"),
        *[chance(k).alias(c) for k, c in enumerate(FEATURE_COLUMNS) if c != "zip_code"],
    )
    a, b, c = (F.col(FEATURE_COLUMNS[k]) for k in (1, 2, 3))
    rows = rows.withColumn("label", 100 * F.sin(9 * a) + 80 * b * c + 5 * chance(99)).cache()
    return rows.where("id % 3 > 0"), rows.where("id % 3 = 0")


def test_leaves_split_where_labels_differ():
    bins = np.array([[0, 3], [0, 1], [5, 3], [5, 1], [5, 2], [9, 9]], dtype=np.int8)
    label = np.array([1.0, 1.0, 7.0, 7.0, 0.0, 4.0])
    weight = np.array([1.0, 2.0, 1.0, 1.0, 0.0, 1.0])  # the fifth row is only scored
    leaf = np.array([0, 0, 0, 0, 0, 1])
    # Names are tried until the one feature drawn for the first leaf is the one that tells.
    name = next(n for n in range(99) if deep_trees._drawn_features(np.array([n], dtype=np.uint64), 2)[0, 0] == 0)
    value, gains = deep_trees.split_leaves(leaf, np.array([name, 1], dtype=np.uint64), bins, label, weight, levels=4)
    assert value.tolist() == [1, 1, 7, 7, 7, 4]
    (where, feature, gain), = gains
    assert where.tolist() == [0] and feature.tolist() == [0] and math.isclose(gain[0], 3 * 2 / 5 * 36)
