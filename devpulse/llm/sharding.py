"""Deal documents into shards of near equal size without splitting groups of equal texts.

Groups are packed by best-fit decreasing: sorted by size, each enters the shard
with the tightest remaining capacity that holds it. Doing this for every group
in one place would not scale, so groups are first packed into parcels, in
parallel, and then the parcels, whose number does not grow with the table, into
shards of the smallest capacity that suffices. Groups too large for an even deal
get shards of their own first.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import bucket_of, materialize, number_within, ship_package


class FreeSpace:
    """Open bins ordered by remaining capacity: a search tree of two balanced levels."""

    def __init__(self, fan_out: int = 512):
        self._fan_out, self._leaves, self._highest = fan_out, [], []

    def add(self, room: int, bin_id: int) -> None:
        at = min(bisect_left(self._highest, (room, bin_id)), len(self._leaves) - 1)
        if at < 0:
            self._leaves, self._highest = [[(room, bin_id)]], [(room, bin_id)]
            return
        leaf = self._leaves[at]
        insort(leaf, (room, bin_id))
        if len(leaf) > self._fan_out:
            half = len(leaf) // 2
            self._leaves[at:at + 1] = [leaf[:half], leaf[half:]]
            self._highest[at:at + 1] = [leaf[half - 1], leaf[-1]]
        else:
            self._highest[at] = leaf[-1]

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (room, bin) with the least room that is at least ``size``."""
        at = bisect_left(self._highest, (size, -1))
        if at == len(self._leaves):
            return None
        leaf = self._leaves[at]
        found = leaf.pop(bisect_left(leaf, (size, -1)))
        if leaf:
            self._highest[at] = leaf[-1]
        else:
            del self._leaves[at], self._highest[at]
        return found


def best_fit_decreasing(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """The bin of each item and the number of bins; an item above ``capacity`` gets a bin of its own."""
    free, bins, n = FreeSpace(), [0] * len(sizes), 0
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = free.take_tightest(sizes[item])
        if found is None:
            found = (max(capacity, sizes[item]), n)
            n += 1
        room, bins[item] = found
        free.add(room - sizes[item], bins[item])
    return bins, n


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity, as bisection finds it, at which best-fit decreasing needs at most ``shards`` bins."""
    low = max(max(sizes, default=0), math.ceil(sum(sizes) / shards))
    high = low + max(sizes, default=0)
    while best_fit_decreasing(sizes, high)[1] > shards:
        high += max(sizes)
    while low < high:
        middle = (low + high) // 2
        if best_fit_decreasing(sizes, middle)[1] <= shards:
            high = middle
        else:
            low = middle + 1
    return high


def deal_evenly(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item, so that shards get near equal sizes.

    An item above the mean shard gets a shard of its own, and so do items that
    can only share one above it; the others are spread over the remaining shards.
    """
    dealt, left, shard = [0] * len(sizes), sorted(range(len(sizes)), key=lambda i: -sizes[i]), 0
    while left:
        weights, free = [sizes[i] for i in left], shards - shard
        bins = [0] + [1] * (len(left) - 1)
        if weights[0] * free < sum(weights):
            bins, _ = best_fit_decreasing(weights, smallest_capacity(weights, free))
            filled = np.bincount(bins, weights, free)
            if filled.min() >= 0.99 * filled.max():
                for item, b in zip(left, bins):
                    dealt[item] = shard + b
                break
            fullest = filled.argmax()
            bins = [int(b != fullest) for b in bins]
        for item, b in zip(left, bins):
            if b == 0:
                dealt[item] = shard
        left, shard = [item for item, b in zip(left, bins) if b], shard + 1
    return dealt


def shard_documents(documents: DataFrame, shards: int | None = 8, capacity: int | None = None,
                    parcels_per_shard: int = 512, groups_per_task: int = 100_000) -> DataFrame:
    """Assign every document a ``shard`` and a gapless ``slot`` in it; equal texts stay together.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``,
    ``shard`` and ``slot``. Give either the number of ``shards``, which get near
    equal sizes as far as groups larger than a shard allow, or a ``capacity`` in bytes, for which as few shards as possible
    are filled. A NULL text has no bytes and groups with empty texts. A group
    larger than the capacity gets a shard of its own. ``doc_id`` is unique.
    """
    text = F.coalesce("text", F.lit(""))
    docs = materialize(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_text")))
    group = ["_text", "text_crc32"]
    groups = docs.groupBy(group).agg(F.sum("size").alias("bytes"))
    total, n_docs = docs.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    parcel = max(1, (capacity or math.ceil(total / shards)) // parcels_per_shard)
    ship_package(documents.sparkSession)

    def fill(key, table):
        table = table.sort_by([("_text", "ascending"), ("text_crc32", "ascending")])
        bins, _ = best_fit_decreasing(table.column("bytes").to_pylist(), parcel)
        ids = (key[0].as_py() << 32) + np.array(bins, np.int64)
        return table.select(["_text", "text_crc32", "bytes"]).append_column("parcel", pa.array(ids))

    dealt = groups.withColumn("_part", bucket_of(math.ceil(n_docs / groups_per_task), *group))
    parcels = materialize(dealt.groupBy("_part").applyInArrow(
        fill, "_text long, text_crc32 long, bytes long, parcel long"))
    # About shards * parcels_per_shard rows, whatever the table's size, and one partly filled parcel per task.
    sizes = parcels.groupBy("parcel").agg(F.sum("bytes").alias("bytes")).orderBy("parcel").collect()
    weights = [r.bytes for r in sizes]
    bins = best_fit_decreasing(weights, capacity)[0] if capacity else deal_evenly(weights, shards)
    places = documents.sparkSession.createDataFrame(
        [(r.parcel, b) for r, b in zip(sizes, bins)], "parcel long, shard int")
    placed = parcels.join(F.broadcast(places), "parcel").select(*group, "shard")
    return number_within(docs.join(placed, group).drop("_text"), "shard", "doc_id", "slot", n_docs)
