"""Mix documents from several sources to target weights by dependent rounding.

Each source gets a target volume; every document of it then has the same
fractional number of copies. Pivotal rounding makes these numbers whole: two
documents are paired, volume moves from one to the other at random until one
of them is whole, and the other goes on to the next pair. Volumes are kept and
every document's expected copies are exact, so a source's taken volume differs
from its target by less than one document.

The pairs form a reduction tree: documents are dealt into small hashed blocks,
each block leaves at most one fractional document per source, and these meet in
fewer blocks, until one block is left. No task ever holds a whole source.
Only DataFrame functions are used, and hashes of the ids stand in for random
numbers, so that reruns agree.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.joins import bounded_broadcast
from .tables import WORD, bucket_of, materialize

WEIGHTS = (3.0, 1.0, 2.0)

# Fold one block. State: `out` the documents made whole, `d` the one still fractional.
# With volumes d.size and y.size and fractions d.part and y.part, `up` moves volume from y to d, `down` from d to y.
_FOLD = """
aggregate(docs, named_struct('out', slice(docs, 1, 0), 'd', cast(null as {row})), (s, y) ->
  if(s.d is null, named_struct('out', s.out, 'd', y),
    element_at(transform(
      array(named_struct(
        'up', least((1 - s.d.part) * s.d.size, y.part * y.size),
        'down', least(s.d.part * s.d.size, (1 - y.part) * y.size))),
      m -> element_at(transform(
        array(if(y.draw * (m.up + m.down) < m.down, m.up, -m.down)),
        moved -> element_at(transform(
          array(named_struct(
            'd', named_struct('id', s.d.id, 'size', s.d.size, 'part', s.d.part + moved / s.d.size, 'draw', s.d.draw),
            'y', named_struct('id', y.id, 'size', y.size, 'part', y.part - moved / y.size, 'draw', y.draw))),
          n -> if(abs(n.y.part - 0.5) >= abs(n.d.part - 0.5),
                  named_struct('out', array_append(s.out, n.y), 'd', n.d),
                  named_struct('out', array_append(s.out, n.d), 'd', n.y))), 1)), 1)), 1)))
"""
_ROW = "struct<id: bigint, size: double, part: double, draw: double>"


def source_targets(totals: DataFrame, share: float = 1.5, most: float = 2.0, weights=WEIGHTS) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, NULL last, carry the ``weights`` in turn and
    divide ``share`` times the total volume by them. No target exceeds ``most``
    times the source's own volume; what lies above is divided again by weight.
    This works on one row per source, not per document.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1))
    all_rows = Window.partitionBy()
    capped = totals.select("source", "source_size", weight.alias("w"),
                           (most * F.col("source_size").cast("double")).alias("cap"))
    filling = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    budget = share * F.sum("source_size").over(all_rows)
    level = ((budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("w").over(all_rows) - F.coalesce(F.sum("w").over(before), F.lit(0.0))))
    filled = capped.withColumn("level", level)
    open_level = F.max(F.when(F.col("level") < F.col("cap") / F.col("w"), F.col("level"))).over(all_rows)
    return filled.select("source", "source_size",
                         F.least("cap", F.coalesce(open_level * F.col("w"), F.col("cap"))).alias("target"))


def mix_sources(documents: DataFrame, share: float = 1.5, most: float = 2.0, weights=WEIGHTS, seed: int = 11,
                block: int = 64) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (both of
    the document's source), ``copies`` and ``taken`` (words, repeats counted).

    A NULL text has size 0. Documents of size 0 carry no volume and are
    rounded one by one; documents with a NULL source
    form one source. ``doc_id`` should be unique: rows that share one get
    decisions of their own. Other columns are ignored.
    """
    sized = materialize(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ratio = F.least(F.lit(most), F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0)))
    targets = materialize(source_targets(totals, share, most, weights).withColumn("ratio", ratio))
    ratios = targets.select(F.col("source").alias("_source"), "ratio")
    wanted = sized.join(bounded_broadcast(ratios), F.col("source").eqNullSafe(F.col("_source")))
    n = sized.count()
    base = F.floor(F.col("ratio") + 1e-9)
    part = F.greatest(F.lit(0.0), F.col("ratio") - base)
    rows = wanted.select("source", "doc_id", F.col("size").cast("double").alias("size"), part.alias("part"))
    rounded = _round_parts(rows.where(F.col("size") > 0), n, seed, block)
    empty = rows.where(F.col("size") == 0).select("source", "doc_id", "size", (_draw("doc_id", seed) < F.col("part")).alias("up"))
    picked = rounded.unionByName(empty)
    known = targets.select(F.col("source").alias("_source"), "source_size", "target", base.alias("base"))
    copies = (F.col("base") + F.col("up").cast("long")).cast("long")
    return (picked.join(bounded_broadcast(known), F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", F.col("size").cast("long").alias("size"), "source_size", "target", copies.alias("copies"))
            .withColumn("taken", F.col("size") * F.col("copies")))


def _draw(doc_id: str, seed: int):
    """A repeatable number in [0, 1) for each id."""
    return F.xxhash64(doc_id, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def _round_parts(rows: DataFrame, n: int, seed: int, block: int) -> DataFrame:
    """Round ``part`` of each row to ``up`` (true or false), keeping each source's volume: the reduction tree."""
    blocks, level, done = max(1, math.ceil(n / block)), 0, []
    while True:
        doc = F.struct(F.col("doc_id").alias("id"), "size", "part", _draw("doc_id", seed + level).alias("draw"))
        folded = (rows.groupBy("source", bucket_of(blocks, "doc_id", F.lit(seed + level)).alias("_block"))
                  .agg(F.sort_array(F.collect_list(doc)).alias("docs"))
                  .select("source", F.expr(_FOLD.format(row=_ROW)).alias("s")))
        whole = folded.select("source", F.explode("s.out").alias("d"))
        done.append(whole.select("source", F.col("d.id").alias("doc_id"), F.col("d.size").alias("size"),
                                 (F.col("d.part") > 0.5).alias("up")))
        rows = folded.select("source", F.col("s.d.id").alias("doc_id"), F.col("s.d.size").alias("size"),
                             F.col("s.d.part").alias("part"))
        level += 1
        if blocks == 1:
            done.append(rows.select("source", "doc_id", "size", (_draw("doc_id", seed + level) < F.col("part")).alias("up")))
            return reduce(DataFrame.unionByName, done)
        blocks = math.ceil(blocks / block)
