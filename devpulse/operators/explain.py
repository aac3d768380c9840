"""Exact tree Shapley values (TreeSHAP, Lundberg, Erion and Lee 2018) for MLlib tree ensembles.

Path-dependent TreeSHAP treats each leaf as a product game: for the features
P on the leaf's path, feature j contributes o_j (the row satisfies all of j's
split conditions on the path) when present and z_j (the share of training rows,
by node counts, that follows j's branches) when absent. A leaf's Shapley
values therefore depend on the row only through the bit pattern of o over P.
For every leaf we tabulate the values of all 2^|P| patterns once (|P| is at
most the tree depth). The tables of the leaves below one node are then added up
in a table over the outcomes of all splits that lead to them, so scoring a batch
of rows takes a few vectorised comparisons and one gather per feature for
each such group of leaves.

The node tables come from the model's saved Parquet data (split feature,
threshold, children, prediction and training count per node), so no private
JVM handle is needed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from ..session import ship_package

#: Levels of splits whose leaves share one table; it has 2 to the number of splits rows.
GROUP_LEVELS = 2


def read_ensemble(spark: SparkSession, model_path: str) -> list:
    """[(tree weight, {node id: node dict})] of a saved MLlib tree model (single tree or ensemble)."""
    data = spark.read.parquet(f"{model_path}/data")
    weights = None
    if "treeID" in data.columns:
        # Ensemble metadata rows are (tree id, tree metadata JSON, tree weight).
        meta = spark.read.parquet(f"{model_path}/treesMetadata")
        weights = {r[0]: float(r[2]) for r in meta.select(*meta.columns[:3]).collect()}
    cols = ["nodeData.id", "nodeData.prediction", "nodeData.rawCount", "nodeData.leftChild", "nodeData.rightChild",
            "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold"]
    if "treeID" in data.columns:
        rows = data.select("treeID", *cols).collect()
    else:
        flat = data.select(*[c.split(".")[-1] for c in ["id", "prediction", "rawCount", "leftChild", "rightChild"]],
                           "split.featureIndex", "split.leftCategoriesOrThreshold")
        rows = [(0, *r) for r in flat.collect()]
    trees: dict = {}
    for tree_id, nid, pred, count, left, right, feat, thr in rows:
        trees.setdefault(tree_id, {})[nid] = {"pred": pred, "count": count, "left": left, "right": right,
                                              "feat": feat, "thr": thr[0] if thr else None}
    return [((weights or {}).get(t, 1.0), trees[t]) for t in sorted(trees)]


def _size_weights(p: int) -> np.ndarray:
    """Shapley weights s! (p - s - 1)! / p! for coalition sizes s = 0..p-1."""
    return np.array([math.factorial(s) * math.factorial(p - s - 1) / math.factorial(p) for s in range(p)])


def _pattern_table(z: np.ndarray) -> np.ndarray:
    """Shapley values of the leaf game for every bit pattern of satisfied features, per unit leaf value.

    For feature i the sum over coalitions S of the other features of
    w(|S|) prod_{j in S} o_j prod_{j not in S} z_j is read off the coefficients
    of prod_{j != i} (z_j + o_j t); the product is built for all 2^p patterns at once.
    """
    p = len(z)
    masks = np.arange(1 << p)
    o = ((masks[:, None] >> np.arange(p)[None, :]) & 1).astype(float)
    w = _size_weights(p)
    table = np.zeros((1 << p, p))
    for i in range(p):
        poly = np.zeros((1 << p, p))
        poly[:, 0] = 1.0
        for j in range(p):
            if j == i:
                continue
            shifted = np.zeros_like(poly)
            shifted[:, 1:] = poly[:, :-1]
            poly = poly * z[j] + shifted * o[:, [j]]
        table[:, i] = (poly * w[None, :]).sum(axis=1) * (o[:, i] - z[i])
    return table


def leaf_tables(ensemble) -> tuple[list, float]:
    """Per group of leaves: (splits, features, table[feature, outcomes of the splits]); and the base value.

    Values are weighted by tree and leaf. A split is (feature, threshold), its
    outcome whether a row's value is at most the threshold.
    """
    groups = []
    base = 0.0
    for weight, nodes in ensemble:
        levels = _levels(nodes)
        below: dict = {}
        root = min(nodes)
        stack = [(root, root, [], 1.0)]
        while stack:
            nid, top, conds, share = stack.pop()
            node = nodes[nid]
            if levels[nid] >= GROUP_LEVELS:
                top = nid
            if node["left"] < 0:
                feats = sorted({c[0] for c in conds})
                z = np.array([np.prod([c[3] for c in conds if c[0] == f]) for f in feats])
                if feats:
                    below.setdefault(top, []).append((feats, conds, weight * node["pred"] * _pattern_table(z)))
                base += weight * node["pred"] * share
                continue
            parent = node["count"] or 1
            for child, is_left in ((node["left"], True), (node["right"], False)):
                ratio = (nodes[child]["count"] or 0) / parent
                stack.append((child, top, conds + [(node["feat"], is_left, node["thr"], ratio)], share * ratio))
        groups += [_joint_table(leaves) for leaves in below.values()]
    return groups, base


def _levels(nodes: dict) -> dict:
    """Levels of splits from each node down to its deepest leaf."""
    levels: dict = {}
    for nid in sorted(nodes, reverse=True):  # Children have larger ids than their parent.
        node = nodes[nid]
        levels[nid] = 0 if node["left"] < 0 else 1 + max(levels[node["left"]], levels[node["right"]])
    return levels


def _joint_table(leaves: list) -> tuple[list, list, np.ndarray]:
    """The leaves' tables added up, for every combination of outcomes of their splits."""
    splits = sorted({(f, thr) for _, conds, _ in leaves for f, _, thr, _ in conds})
    names = sorted({f for f, _ in splits})
    outcomes = (np.arange(1 << len(splits))[:, None] >> np.arange(len(splits))) & 1 == 1
    total = np.zeros((len(outcomes), len(names)))
    for feats, conds, table in leaves:
        pattern = np.zeros(len(outcomes), dtype=np.int64)
        for j, f in enumerate(feats):
            met = np.all([outcomes[:, splits.index((f, thr))] == is_left for cf, is_left, thr, _ in conds if cf == f], axis=0)
            pattern |= met.astype(np.int64) << j
        total[:, [names.index(f) for f in feats]] += table[pattern]
    return splits, names, total.T.copy()


def shap_values(x: np.ndarray, groups, n_features: int) -> np.ndarray:
    """Shapley values (rows × features) of a batch from precomputed tables."""
    columns = np.ascontiguousarray(x.T)
    phi = np.zeros((n_features, x.shape[0]))
    for splits, names, table in groups:
        outcome = np.zeros(x.shape[0], dtype=np.int64)
        for j, (f, thr) in enumerate(splits):
            outcome += (columns[f] <= thr) * (1 << j)
        for f, values in zip(names, table):
            phi[f] += values.take(outcome)
    return phi.T


def explain_rows(df: DataFrame, features: Sequence[str], groups, base: float,
                 key: Sequence[str] = ("developer", "event_date", "repo_name")) -> DataFrame:
    """One row per input row and feature: its Shapley attribution and the model's base value."""
    ship_package(df.sparkSession)
    feats = list(features)
    schema = StructType([*[df.schema[k] for k in key], StructField("attributions", ArrayType(DoubleType()))])

    def run(batches):
        for batch in batches:
            x = np.array([batch.column(c).to_numpy(zero_copy_only=False) for c in feats], dtype=float)
            phi = shap_values(x.T, groups, len(feats))
            ends = np.arange(0, phi.size + 1, len(feats), dtype=np.int32)
            found = pa.ListArray.from_arrays(ends, np.ascontiguousarray(phi).reshape(-1))
            yield pa.RecordBatch.from_arrays([*[batch.column(k) for k in key], found], [*key, "attributions"])

    rows = df.select(*key, *[F.col(c).cast("double").alias(c) for c in feats]).mapInArrow(run, schema)
    names = F.array(*[F.lit(f) for f in feats])
    return rows.select(*key, F.posexplode("attributions").alias("_place", "attribution")).select(
        *key, F.get(names, F.col("_place")).alias("feature"), "attribution", F.lit(float(base)).alias("base_value"))
