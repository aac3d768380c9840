"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function maps every shingle to a number; a document's sketch retains
the smallest ones. Inverted lists of the retained values find documents whose
sketches overlap, the sketch of two documents' union estimates their
similarity, and the full shingle sets verify what is left.

Two things keep popular passages and large groups of copies cheap without
losing a link. A document only enters the lists of its rarest retained values:
so many that it must meet every partner there. And documents in a list are
first compared with one member; the others are compared among themselves only
where that has not joined them already.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components, unite
from .tables import materialize, ship_package
from .word_hashes import mix, word_hashes

_BATCH_BYTES = 1 << 20
_COLUMNS = 8192
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0xD1342543DE82EF95)


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """The distinct hashed ``width``-word shingles of each UTF-8 text, ascending.

    A-Z are lowered and words end at ASCII white space. A text of fewer words
    is one shingle, a text without words has none.
    """
    codes = _LOWER[np.frombuffer(b"\0".join([*texts, b""]), np.uint8)]
    ends = np.cumsum([len(t) + 1 for t in texts])
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    blank[ends - 1] = True
    words, starts = word_hashes(codes, blank)
    joined = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        joined = joined * _STEP + words[k:k + len(joined)]
    joined = mix(joined) >> np.uint64(1)
    bounds = np.searchsorted(starts, np.concatenate([[0], ends])).tolist()
    sets = []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= width:
            sets.append(np.unique(joined[a:b - width + 1]))
        elif b > a:
            one = b - a
            for word in words[a:b].tolist():
                one = (one * int(_STEP) + word) % (1 << 64)
            sets.append(mix(np.array([one], np.uint64)) >> np.uint64(1))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def _all_sets(texts: list[str | None], width: int):
    """``shingle_sets`` in runs of about a megabyte."""
    run, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        if run and size + len(data) > _BATCH_BYTES:
            yield from shingle_sets(run, width)
            run, size = [], 0
        run.append(data)
        size += len(data)
    if run:
        yield from shingle_sets(run, width)


def sketches(documents: DataFrame, width: int = 5, retained: int = 64) -> DataFrame:
    """``doc_id``, ``n_shingles``, two fingerprints of the whole set and the ``retained`` smallest values."""
    ship_package(documents.sparkSession)
    schema = "doc_id long, n_shingles long, print_a long, print_b long, sketch array<long>"

    def run(batches):
        for batch in batches:
            counts, a, b, kept = [], [], [], []
            for found in _all_sets(batch.column(1).to_pylist(), width):
                counts.append(len(found))
                a.append(int(mix(found).sum() >> np.uint64(1)))
                b.append(int(np.bitwise_xor.reduce(mix(found + np.uint64(1))) >> np.uint64(1)))
                kept.append(found[:retained].astype(np.int64))
            offsets = np.cumsum([0, *map(len, kept)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int64), *kept])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), lists],
                ["doc_id", "n_shingles", "print_a", "print_b", "sketch"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def least_overlap(n: Column | int, retained: int, similarity: float) -> Column:
    """How many retained values two similar documents share at least, one of them with ``n`` shingles.

    Exact while both sketches hold whole sets. Beyond that the overlap follows
    the hash: five standard deviations below its mean.
    """
    whole = F.ceil(F.lit(similarity) * n - 1e-9)
    sampled = retained * similarity - 5 * math.sqrt(retained * similarity * (1 - similarity))
    return F.when(n <= math.floor(retained * similarity), whole).otherwise(F.lit(max(1, math.floor(sampled)))).cast("int")


def near_duplicates(documents: DataFrame, width: int = 5, similarity: float = 0.8, retained: int = 64,
                    small_list: int = 64, block: int = 512) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``similarity`` or more, also over others.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` in reach) and ``kept``, true for that document.
    A NULL or empty text, or one without words, has no shingles and links with
    nothing. Rows that share a ``doc_id`` should share their text. Other
    columns are ignored.
    """
    signed = materialize(sketches(documents, width, retained))
    same = ["n_shingles", "print_a", "print_b"]
    classes = signed.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("id"))
    heads = materialize(signed.join(classes.select("id"), F.col("doc_id") == F.col("id"), "left_semi")
                        .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "sketch"))
    lists = materialize(_rare_lists(heads, retained, similarity))
    # Only documents in a list can have partners: the texts of the others never move again.
    texts = materialize(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                        .join(lists.select("id"), F.col("doc_id") == F.col("id"), "left_semi"))

    pivots = lists.groupBy("value").agg(F.min("id").alias("pivot"))
    stars = lists.join(pivots, "value").where("id <> pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
    links = materialize(_verified(_likely(stars, heads, retained, similarity), texts, width, similarity))
    groups = connected_components(links)

    grouped = lists.join(groups, lists["id"] == groups["node"], "left").select("value", "id", F.coalesce("component", "id").alias("comp"))
    mixed = grouped.groupBy("value").agg(F.count(F.lit(1)).alias("m"), F.min("comp").alias("lo"), F.max("comp").alias("hi")).where("lo < hi")
    open_lists = materialize(grouped.join(mixed.select("value", "m"), "value"))
    few = open_lists.where(F.col("m") <= small_list)
    right = few.select("value", F.col("id").alias("b"), F.col("comp").alias("comp_b"))
    pairs = few.join(right, "value").where("id > b and comp <> comp_b").select(F.col("id").alias("a"), "b")
    more = _verified(_likely(pairs.distinct(), heads, retained, similarity), texts, width, similarity)
    long_lists = open_lists.where(F.col("m") > small_list)
    if not long_lists.isEmpty():
        more = more.unionByName(_links_of_long_lists(long_lists, texts, width, similarity, block))
    more = materialize(more)
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    named = classes.join(groups, classes["id"] == groups["node"], "left").select(*same, F.coalesce("component", "id").alias("component"))
    return signed.join(named, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"))


def _rare_lists(heads: DataFrame, retained: int, similarity: float) -> DataFrame:
    """(value, id): each document under its rarest retained values, as many as it needs to meet all partners."""
    postings = heads.select("id", F.explode("sketch").alias("value"))
    shared = postings.groupBy("value").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    met = postings.join(shared, "value").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("df", "value"))).alias("values")).join(heads.select("id", "n"), "id")
    prefix = F.size("values") - least_overlap(F.col("n"), retained, similarity) + 1
    return met.where(prefix > 0).select("id", F.explode(F.slice("values", F.lit(1), prefix)).alias("v")).select(F.col("v.value").alias("value"), "id")


def _likely(pairs: DataFrame, heads: DataFrame, retained: int, similarity: float) -> DataFrame:
    """Pairs (a, b) that the sketch of their union does not rule out."""
    left = heads.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("s_a"))
    right = heads.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("s_b"))
    union = F.slice(F.array_sort(F.array_union("s_a", "s_b")), 1, retained)
    shared = F.size(F.array_intersect(F.array_intersect("s_a", "s_b"), union))
    spread = 5 * math.sqrt(similarity * (1 - similarity) / retained)
    sized = pairs.join(left, "a").join(right, "b").where(F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b") - 1e-9)
    return sized.where(shared >= (similarity - spread) * F.size(union)).select("a", "b")


def _verified(pairs: DataFrame, texts: DataFrame, width: int, similarity: float) -> DataFrame:
    """Pairs whose full shingle sets are similar enough, from the documents' ``texts``."""
    parts = round(similarity * 100)

    def run(batches):
        last, mine = None, None
        for batch in batches:
            a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            keep = []
            for start in range(0, len(a), 64):
                other = list(_all_sets(batch.column(2)[start:start + 64].to_pylist(), width))
                for k, found in enumerate(other, start):
                    if b[k] != last:
                        last, mine = b[k], next(_all_sets([batch.column(3)[k].as_py()], width))
                    both = len(np.intersect1d(found, mine, assume_unique=True))
                    keep.append(100 * both >= parts * (len(found) + len(mine) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    found = pairs.join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a")
    found = found.join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b")
    return found.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _links_of_long_lists(lists: DataFrame, texts: DataFrame, width: int, similarity: float, block: int) -> DataFrame:
    """Verified links that join the components met in long lists, found block against block.

    Long lists mostly repeat the same documents, so lists that share one are
    compared as one group. A pair of blocks reports only as many links as it
    takes to join what belongs together.
    """
    first = lists.groupBy("value").agg(F.min("id").alias("b"))
    met = lists.join(first, "value").select(F.col("id").alias("a"), "b").distinct()
    groups = connected_components(met).withColumnRenamed("component", "group")
    sizes = groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    members = lists.select("id", "comp").distinct().join(groups, F.col("id") == F.col("node")).join(sizes, "group")
    mine = F.pmod(F.xxhash64("id"), F.col("blocks"))
    cut = members.select("group", "id", "comp", mine.alias("mine"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    cut = cut.select("group", "id", "comp", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))
    parts = round(similarity * 100)

    def run(key, table):
        table = table.sort_by("id")
        ids = table.column("id").to_numpy()
        sets = list(_all_sets(table.column("text").to_pylist(), width))
        sizes = np.array([len(s) for s in sets])
        values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row, column = np.repeat(np.arange(len(sets)), sizes)[count[column] > 1], (np.cumsum(count > 1) - 1)[column[count[column] > 1]]
        shared = np.zeros((len(sets), len(sets)), np.float32)
        for low in range(0, int((count > 1).sum()), _COLUMNS):
            now = (column >= low) & (column < low + _COLUMNS)
            held = np.zeros((len(sets), _COLUMNS), np.float32)
            held[row[now], column[now] - low] = 1
            shared += held @ held.T
        alike = 100 * shared >= parts * (sizes[:, None] + sizes - shared)
        x, y = np.nonzero(np.triu(alike, 1))
        root = np.unique(table.column("comp").to_numpy(), return_index=True, return_inverse=True)
        root = root[1][root[2]]
        before = root.copy()
        unite(root, x, y)
        new = before != root
        return pa.table({"a": ids[before[new]], "b": ids[root[new]]})

    return (cut.join(texts.select("doc_id", "text"), F.col("id") == F.col("doc_id")).select("group", "i", "j", "id", "comp", "text")
            .groupBy("group", "i", "j").applyInArrow(run, "a long, b long").distinct())
