"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it can reach, ``component``, for every node of ``links`` (columns ``a``, ``b``).

    Each round hangs a node's neighbours below its smallest one and moves nodes
    up to the neighbour's own smallest neighbour, so paths shrink by half and
    no node's neighbours are ever gathered in one place.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("w")).distinct())
    while True:
        low = edges.groupBy("u").agg(F.min("w").alias("m"))
        above = low.select(F.col("u").alias("m"), F.col("m").alias("top"))
        hung = edges.join(low, "u").where("w <> m").select(F.col("w").alias("u"), F.col("m").alias("w"), F.lit(True).alias("moved"))
        raised = low.join(above, "m", "left").select(
            "u", F.coalesce("top", "m").alias("w"), F.col("top").isNotNull().alias("moved"))
        edges = materialize(hung.unionByName(raised).groupBy("u", "w").agg(F.max("moved").alias("moved")))
        if edges.where("moved").isEmpty():
            break
        edges = edges.drop("moved")
    roots = edges.select(F.col("w").alias("node"), F.col("w").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("w").alias("component")).unionByName(roots)


def unite(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Join the groups of each ``x`` and ``y`` in place; ``root`` names every row's group by its first row."""
    while len(x):
        a, b = root[x], root[y]
        apart = a != b
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]
