"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree halves the vectors again and again by their projection on a random
direction, at the median; vectors close to it go both ways. Vectors are compared
within the leaves of all trees, and links found anywhere are united. Cuts through
a large group of near copies would part many linked vectors, so such groups are
compared whole, and large ones part by part in many tasks.

A pair can meet in several leaves. It is counted in the first one only, which
both vectors' lists of leaves tell, so that pairs never leave their leaf: it
reports a number of links and one link to the smallest member per vector.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components, unite
from .tables import materialize, ship_package
from .vectors import directions, matrix, usable


class ProjectionForest:
    """Groups of vectors to compare, called leaves: balls around large groups of near copies, then the trees' leaves.

    ``reach`` is the largest distance of linked vectors. A ball's core has that
    radius and its leaf twice as much, so it holds all links of the core, whose
    vectors enter no later leaf. Trees split nodes above ``leaf_rows`` vectors
    with a band at least as wide as ``reach``. A node stays whole where the band
    would hold a third of it, or where the splits above may already have parted
    three in ten of the linked pairs. ``parts`` tells into how many parts a leaf
    is cut to be compared part against part.
    """

    def __init__(self, sample: np.ndarray, n: int, least: float, trees: int, leaf_rows: int, spill: float, seed: int = 3):
        rng = np.random.default_rng(seed)
        weight = n / len(sample)
        most = max(leaf_rows / weight, 32)
        self.least, self.shell = least, 2 * least * least - 1 - 1e-9
        self.balls, sizes = self._dense(sample, most / 16, rng) if n > leaf_rows and least > 0 else (sample[:0], [])
        rest = sample[~(sample @ self.balls.T >= least).any(axis=1)]
        reach = math.sqrt(max(0.0, 2 - 2 * least))
        self.steps, self.roots, self.cuts, self.below = [], [], [], []
        for _ in range(trees if len(rest) > most else 1):
            self.roots.append(len(self.cuts))
            steps, level = [], [(self._node(), np.arange(len(rest)), 0.0)]
            while level:
                step, deeper = rng.standard_normal(sample.shape[1]), []
                heights = rest @ step
                for node, rows, parted in level:
                    low, high, share = self._band(heights[rows], spill, reach) if len(rows) > most else (0, 0, None)
                    if share is None or parted + share / 6 > 0.3:
                        sizes.append((len(self.balls) + node, len(rows)))
                        continue
                    self.cuts[node], self.below[node] = (low, high), self._node()
                    right = self._node()
                    deeper.append((right - 1, rows[heights[rows] < high], parted + share / 6))
                    deeper.append((right, rows[heights[rows] >= low], parted + share / 6))
                steps.append(step)
                level = deeper
            self.steps.append(np.array(steps))
        self.cuts, self.below = np.array(self.cuts), np.array(self.below)
        self.parts = np.ones(len(self.balls) + len(self.cuts), np.int64)
        for leaf, size in sizes:
            self.parts[leaf] = max(1, math.ceil(size * weight / (4 * leaf_rows)))

    def _node(self) -> int:
        self.cuts.append((0.0, 0.0))
        self.below.append(-1)
        return len(self.cuts) - 1

    @staticmethod
    def _band(heights: np.ndarray, spill: float, reach: float) -> tuple[float, float, float | None]:
        """Lower and upper bound of the rows that go both ways and their share; no share if splitting doesn't pay."""
        low, high = np.quantile(heights, (0.5 - spill, 0.5 + spill))
        narrow = high - low < reach
        if narrow:
            low, high = (low + high - reach) / 2, (low + high + reach) / 2
        share = np.mean((heights >= low) & (heights < high))
        return low, high, None if narrow and share > 1 / 3 else share

    def _dense(self, sample: np.ndarray, least_rows: float, rng, tries: int = 2048) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """Centres of balls whose core holds ``least_rows`` sampled vectors, and each ball's leaf with its size."""
        seeds = sample[rng.permutation(len(sample))[:tries]]
        crowd = np.concatenate([(seeds[i:i + 256] @ sample.T >= self.least).sum(axis=1) for i in range(0, len(seeds), 256)])
        centres, sizes, free = [], [], np.ones(len(sample), bool)
        for seed in seeds[np.argsort(-crowd, kind="stable")[:(crowd >= least_rows).sum()]]:
            if any(seed @ c >= self.least for c in centres):
                continue
            centre = sample[sample @ seed >= self.least].mean(axis=0)
            centre /= np.linalg.norm(centre)
            near = sample @ centre
            core = (near >= self.least) & free
            if core.sum() >= max(least_rows, (near >= self.shell).sum() / 2):
                centres.append(centre)
                sizes.append((len(sizes), int((near >= self.shell).sum())))
                free &= ~core
        return np.array(centres).reshape(-1, sample.shape[1]), sizes

    def leaves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (row, leaf) pairs, ordered by row and leaf; leaves are numbered through balls and trees."""
        near = rows @ self.balls.T
        core = near >= self.least
        settled = core.any(axis=1)
        last = np.where(settled, core.argmax(axis=1) if len(self.balls) else 0, len(self.balls))
        found = [np.nonzero((near >= self.shell) & (np.arange(len(self.balls)) <= last[:, None]))]
        for root, steps in zip(self.roots, self.steps):
            who = np.flatnonzero(~settled)
            node = np.full(len(who), root)
            for step in steps:
                ended = self.below[node] < 0
                found.append((who[ended], node[ended] + len(self.balls)))
                who, node = who[~ended], node[~ended]
                height = (rows @ step)[who]
                left, right = height < self.cuts[node, 1], height >= self.cuts[node, 0]
                who, node = np.concatenate([who[left], who[right]]), np.concatenate([self.below[node[left]], self.below[node[right]] + 1])
        who, leaf = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((leaf, who))
        return who[order], leaf[order]

    def part(self, ids: np.ndarray, leaf: np.ndarray | int) -> np.ndarray:
        """The part of a leaf that each vector belongs to."""
        mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
        return mixed.astype(np.int64) % self.parts[leaf]


def leaf_links(rows: np.ndarray, copies: np.ndarray, leaves: np.ndarray, leaf: int, least: float,
               part: np.ndarray | None = None, block: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """For unit vectors that share a leaf: links not counted in an earlier leaf, and the first row in reach.

    ``leaves`` has each row's leaves, padded with -1. With ``part``, only rows
    of the lower part are compared with rows of the higher one.
    """
    links, root = np.zeros(len(rows)), np.arange(len(rows))
    ours, theirs = (root.copy(), root.copy()) if part is None else (np.flatnonzero(part == part.min()), np.flatnonzero(part != part.min()))
    before = ((leaves >= 0) & (leaves < leaf)).any(axis=1)
    for low in range(0, len(ours), block):
        a, b = ours[low:low + block], theirs[low if part is None else 0:]
        near = rows[a] @ rows[b].T >= least
        if part is None:
            near &= a[:, None] < b
        x, y = np.nonzero(near & (root[a][:, None] != root[b]))
        unite(root, a[x], b[y])
        x, y = np.nonzero(near & before[a][:, None] & before[b])
        earlier = np.zeros(len(x), bool)
        for column in leaves.T:
            mine = column[a[x]]
            used = np.flatnonzero((mine >= 0) & (mine < leaf) & ~earlier)
            earlier[used] = (leaves[b[y[used]]] == mine[used][:, None]).any(axis=1)
        near[x[earlier], y[earlier]] = False
        near = near.astype(float)
        links[a] += near @ copies[b]
        links[b] += copies[a] @ near
    return links.astype(np.int64), root


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, trees: int = 8, leaf_rows: int = 8192,
                           spill: float = 0.05, sample_rows: int = 65_536) -> DataFrame:
    """Link vectors of equal label whose cosine is ``least`` or more; needs ``vec_id``, ``embedding``, ``label``.

    Returns per row ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id in reach) and ``kept``, true for that
    row. NULL, zero and non-finite vectors and rows without a label link with
    nothing; vectors of different length are not compared. Identical vectors
    of a label are compared once. The trees' medians come from about
    ``sample_rows`` vectors, and a leaf holds up to ``leaf_rows`` vectors, or more
    where a split would part linked vectors or leave fewer than 16 sampled ones.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                          F.col("embedding").cast("array<double>").alias("v"), usable("embedding").alias("ok"))
    ok = F.col("ok") & F.col("label").isNotNull()
    same = ["label", "v"]
    classes = materialize(rows.where(ok).groupBy(same).agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
                          .withColumn("dim", F.size("v")))
    links, edges = [], []
    for dim, n in classes.groupBy("dim").count().collect():  # one row per vector length
        of_dim = classes.where(F.col("dim") == dim)
        chosen = of_dim.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < math.ceil((1 << 30) * min(1.0, sample_rows / n)))
        sample = directions(matrix(chosen.select("v").toArrow().column("v"))) if n > leaf_rows else np.ones((1, dim))
        found = materialize(_compare(of_dim, ProjectionForest(sample, n, least, trees, leaf_rows, spill), least))
        links.append(found.groupBy("id").agg(F.sum("links").alias("links")))
        edges.append(found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    if not links:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    for more, other in zip(links[1:], edges[1:]):
        links[0], edges[0] = links[0].unionByName(more), edges[0].unionByName(other)
    known = classes.join(links[0], "id", "left").join(connected_components(edges[0]).withColumnRenamed("node", "id"), "id", "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    joined = rows.withColumn("v", F.when(ok, F.col("v"))).join(known, same, "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                         (component == F.col("vec_id")).alias("kept"))


def _compare(classes: DataFrame, forest: ProjectionForest, least: float) -> DataFrame:
    """Links and smallest member in reach (``id``, ``links``, ``root``) of every vector in every leaf."""
    sent = classes.sparkSession.sparkContext.broadcast(forest)

    def route(batches):
        forest = sent.value
        for batch in batches:
            who, leaf = forest.leaves(directions(matrix(batch.column("v"))))
            offsets = np.searchsorted(who, np.arange(batch.num_rows + 1)).astype(np.int32)
            # A part meets every part of its leaf: one task for each pair of parts.
            parts = forest.parts[leaf]
            ends = np.concatenate([[0], np.cumsum(parts)])
            own = np.repeat(forest.part(batch.column("id").to_numpy()[who], leaf), parts)
            other = np.arange(ends[-1]) - np.repeat(ends[:-1], parts)
            tasks = (np.repeat(leaf, parts) << 40) + (np.minimum(own, other) << 20) + np.maximum(own, other)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(leaf)),
                 pa.ListArray.from_arrays(pa.array(ends[offsets].astype(np.int32)), pa.array(tasks))],
                [*batch.schema.names, "leaves", "tasks"])

    def compare(key, table):
        table = table.sort_by("id")
        lists = table.column("leaves").combine_chunks()
        counts = np.diff(lists.offsets.to_numpy())
        leaves = np.full((len(counts), counts.max()), -1)
        leaves[np.arange(counts.max()) < counts[:, None]] = lists.flatten().to_numpy()
        ids, task = table.column("id").to_numpy(), key[0].as_py()
        leaf, low, high = task >> 40, task >> 20 & 0xFFFFF, task & 0xFFFFF
        part = None if low == high else (sent.value.part(ids, leaf) == high).astype(int)
        links, root = leaf_links(directions(matrix(table.column("v"))), table.column("copies").to_numpy(), leaves, leaf, least, part)
        met = (links > 0) | (root != np.arange(len(root)))
        return pa.table({"id": ids[met], "links": links[met], "root": ids[root[met]]})

    rows = classes.select("id", "label", "copies", "v")
    routed = rows.mapInArrow(route, "id long, label " + dict(rows.dtypes)["label"] + ", copies long, v array<double>, leaves array<long>, tasks array<long>")
    return routed.withColumn("task", F.explode("tasks")).drop("tasks").groupBy("task", "label").applyInArrow(compare, "id long, links long, root long")
