"""Nearest vectors by cosine, with a vantage-point tree per shard.

On unit vectors the largest cosine is the smallest Euclidean distance, a
metric, so the triangle inequality tells which side of a vantage point's
sphere cannot hold a nearer vector. The inequality is relaxed by a factor: at
1 nothing is missed, above it more branches are skipped. Vectors are dealt
into shards of bounded size, each with a tree of its own; queries visit all
shards in blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import bucket_of, materialize, ship_package
from .vectors import directions, matrix, usable


class VantageTree:
    """A tree over the rows of ``points``, kept as an order of them and one radius per inner node.

    A node covers a range of rows. Its first row is the vantage point; the
    nearer half of the others follows, then the farther half.
    """

    def __init__(self, points: np.ndarray, order: np.ndarray, radius: np.ndarray, leaf: int = 256):
        self.points, self.order, self.radius, self.leaf = points, order, radius, leaf

    @classmethod
    def build(cls, points: np.ndarray, leaf: int = 256) -> VantageTree:
        order, radius = np.arange(len(points)), np.zeros(len(points))
        ranges = [(0, len(points))]
        while ranges:
            low, high = ranges.pop()
            if high - low <= leaf:
                continue
            rest = order[low + 1:high]
            far = _distance(points[rest], points[order[low]])
            middle = len(rest) // 2
            halves = np.argpartition(far, middle)
            radius[low] = far[halves[middle]]
            order[low + 1:high] = rest[halves]
            ranges += [(low + 1, low + 1 + middle), (low + 1 + middle, high)]
        return cls(points[order], order, radius, leaf)

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, keep: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of the ``keep`` nearest rows found for each query.

        ``own`` is the row to leave out for each query, or -1. Branches are
        skipped by the distance of the k-th nearest row found so far.
        """
        near = np.full((len(queries), keep), np.inf)
        found = np.full((len(queries), keep), -1)

        def look(rows: slice, who: np.ndarray) -> np.ndarray:
            far = _distance(queries[who][:, None] if rows.stop - rows.start == 1 else queries[who], self.points[rows])
            seen = np.where(self.order[rows] == own[who][:, None], np.inf, far)
            all_near = np.concatenate([near[who], seen], axis=1)
            all_found = np.concatenate([found[who], np.broadcast_to(self.order[rows], seen.shape)], axis=1)
            best = np.argsort(all_near, axis=1, kind="stable")[:, :keep]
            near[who], found[who] = np.take_along_axis(all_near, best, 1), np.take_along_axis(all_found, best, 1)
            return far[:, 0]

        def visit(low: int, high: int, who: np.ndarray) -> None:
            if not len(who) or low >= high:
                return
            if high - low <= self.leaf:
                look(slice(low, high), who)
                return
            gap = look(slice(low, low + 1), who) - self.radius[low]
            middle = low + 1 + (high - low - 1) // 2
            inside = gap < 0
            visit(low + 1, middle, who[inside])
            visit(middle, high, who[~inside])
            open_ = np.abs(gap) * relax <= near[who, k - 1] + 1e-9
            visit(middle, high, who[inside & open_])
            visit(low + 1, middle, who[~inside & open_])

        visit(0, len(self.points), np.arange(len(queries)))
        return found, near


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of unit vectors: every row of ``a`` to every row of ``b``, or to the one vector ``b``."""
    if a.ndim == 3:
        a = a[:, 0]
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def nearest_vectors(points: DataFrame, queries: DataFrame, k: int = 5, relax: float = 1.1, shard_rows: int = 8192,
                    query_rows: int = 1024) -> DataFrame:
    """The ``k`` nearest ``points`` of each of the ``queries``, both with ``vec_id`` and ``embedding``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine
    in double precision on the original vectors; ties go to the smaller id. A
    row is never its own neighbour. Vectors that are NULL or zero or hold NULL
    or non-finite components take no part; vectors are compared with those of
    equal length only. Of identical vectors only the k + 1 smallest ids enter the
    index, as no other can be among the nearest.
    """
    ship_package(points.sparkSession)
    clean = [t.where(usable("embedding")).select(
        F.size("embedding").alias("dim"), F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").cast("array<double>").alias("v")) for t in (points, queries)]
    copy = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    indexed = materialize(clean[0].withColumn("_copy", copy).where(F.col("_copy") <= k + 1).drop("_copy"))
    shards = max(1, math.ceil(indexed.count() / shard_rows))
    blocks = math.ceil(clean[1].count() / query_rows)

    def build(key, table):
        rows = matrix(table.column("v"))
        tree = VantageTree.build(directions(rows))
        ids = table.column("id").to_numpy()
        return pa.table({"dim": [key[0].as_py()], "shard": [key[1].as_py()], "ids": [ids.tobytes()], "rows": [rows.tobytes()],
                         "order": [tree.order.tobytes()], "radius": [tree.radius.tobytes()]},
                        schema=pa.schema([("dim", pa.int32()), ("shard", pa.int64())] + [(c, pa.binary()) for c in ("ids", "rows", "order", "radius")]))

    trees = indexed.withColumn("shard", bucket_of(shards, "id")).groupBy("dim", "shard").applyInArrow(
        build, "dim int, shard long, ids binary, rows binary, order binary, radius binary")
    asked = clean[1].groupBy("dim", bucket_of(blocks, "id").alias("block")).agg(
        F.collect_list("id").alias("query_ids"), F.flatten(F.collect_list("v")).alias("query_rows"))
    visits = asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    keep = 2 * (k + 1)

    def search(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                cells = {name: batch.column(name)[row] for name in batch.schema.names}
                dim = cells["dim"].as_py()
                ids, order = (np.frombuffer(cells[c].as_py(), np.int64) for c in ("ids", "order"))
                rows = np.frombuffer(cells["rows"].as_py(), np.float64).reshape(-1, dim)
                tree = VantageTree(directions(rows)[order], order, np.frombuffer(cells["radius"].as_py(), np.float64))
                query_ids = cells["query_ids"].values.to_numpy()
                asked = cells["query_rows"].values.to_numpy().reshape(-1, dim)
                place = np.argsort(ids)
                at = place[np.minimum(np.searchsorted(ids, query_ids, sorter=place), len(ids) - 1)]
                found, near = tree.search(directions(asked), np.where(ids[at] == query_ids, at, -1), k, keep, relax)
                q, slot = np.nonzero(np.isfinite(near))
                hit = found[q, slot]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[q]), pa.array(ids[hit]), pa.array(cosine(asked[q], rows[hit]))], ["query_id", "vec_id", "score"])

    # Visits repeat the queries for every shard, so sizes estimated from the queries must not lead to a broadcast.
    hits = visits.hint("merge").join(trees, ["dim", "shard"]).mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``."""
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
