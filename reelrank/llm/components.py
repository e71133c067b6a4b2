"""Connected components of links between rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking positions ``a`` with ``b``: the least position reached.

    Lets a task pass on a few links that connect its rows instead of every link
    it finds, of which a group of near copies has a quadratic number.
    """
    while True:
        left, right = labels[a], labels[b]
        apart = left != right
        if not apart.any():
            return labels
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, shorter := labels[labels]):
            labels = shorter


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links`` (a, b: long): columns node, root.

    Each round sends every node to the neighbour, or itself, that comes first in a
    random order, and then links what is left. The order changes from round to
    round, so long chains shrink as fast as stars do and the number of rounds grows
    with the logarithm of the largest component. Roots are arbitrary nodes. Null
    nodes are ignored. Needs a checkpoint folder.
    """
    links = links.where("a <> b").select("a", "b").checkpoint()
    roots, turn = None, 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = (both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", F.lit(turn)), "b")).alias("to"))
                .withColumn("own", F.struct(F.xxhash64("a", F.lit(turn)), F.col("a").alias("b")))
                .select(F.col("a").alias("node"), F.least("to", "own")["b"].alias("next"))
                .checkpoint())
        if roots is None:
            roots = step.withColumnRenamed("next", "root")
        else:
            roots = (roots.join(step.withColumnRenamed("node", "root"), "root", "left")
                     .select("node", F.coalesce("next", "root").alias("root"))).checkpoint()
        links = (links.join(step.select(F.col("node").alias("a"), F.col("next").alias("x")), "a")
                 .join(step.select(F.col("node").alias("b"), F.col("next").alias("y")), "b")
                 .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                 .distinct().checkpoint())
        turn += 1
    return roots if roots is not None else links.select(F.col("a").alias("node"),
                                                        F.col("b").alias("root"))
