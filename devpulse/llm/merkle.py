"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Leaves form one tree per group, in order; the groups' roots form a last tree.
Every eight consecutive nodes become one node of the next level, the digest of
their joined digests; a level's last node may stand on fewer, even on one.

Aligned runs of 4096 leaves are built each on their own. A builder appends
every node to its segment of the log as soon as it is complete, children before
parents. So a node's place in the log follows from the sizes of the subtrees
before it, and the siblings that make up a proof are read by their places. The
segments' last nodes are the leaves of the next tier, until one segment holds
what is left of a tree.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import materialize, ship_package

ARITY = 8
SEGMENT_LEVELS = 4
SEGMENT_LEAVES = ARITY ** SEGMENT_LEVELS

_LOG = "tree string, segment long, size long, nodes array<string>, top string"
_STEPS = "array<struct<before:string,after:string>>"
_STEP_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of the columns, each as its length in bytes, a colon and its text, or ``-`` for NULL."""
    fields = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")),
                         F.lit("-")) for c in columns]
    return F.sha2(F.concat(*fields), 256)


def in_order(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """Add ``index``, from 0 in the given order within each ``tree``, and ``size``, the tree's row count.

    A range shuffle deals the rows out, so a tree may hold most of the table.
    """
    keys = [F.col(tree), *[F.col(c).asc_nulls_first() for c in order]]
    row_in_part = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    dealt = materialize(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                        .withColumn("_part", F.spark_partition_id()).withColumn("_row", row_in_part))
    group = Window.partitionBy(tree)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = dealt.groupBy(tree, "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        tree, "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(group).alias("size"))
    return dealt.join(runs, [tree, "_part"]).select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("index"), "size")


def _digest(run: list[str]) -> str:
    return hashlib.sha256("".join(run).encode()).hexdigest()


def levels_of(leaves: int, size: int) -> int:
    """Levels above the leaves in a segment of a tree with ``size`` leaves."""
    if size > SEGMENT_LEAVES:
        return SEGMENT_LEVELS
    levels = 0
    while ARITY ** levels < leaves:
        levels += 1
    return levels


def append_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a segment in the order of their completion."""
    log, waiting = [], [[] for _ in range(levels + 1)]

    def add(level: int, digest: str) -> None:
        log.append(digest)
        waiting[level].append(digest)
        if level < levels and len(waiting[level]) == ARITY:
            close(level)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        add(level + 1, _digest(run))

    for leaf in leaves:
        add(0, leaf)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def log_places(level: int, leaves: int, levels: int) -> np.ndarray:
    """Places in the log of all nodes of a level: what was complete before each, by the sizes of the subtrees."""
    span = ARITY ** level
    stops = np.minimum(np.arange(span, leaves + span, span), leaves)
    places = stops - 1
    for lower in range(1, level + 1):
        places = places + -(-stops // ARITY ** lower)
    for higher in range(level + 1, levels + 1):
        places = places + (stops - 1) // ARITY ** higher
    return places


def leaf_steps(log: list[str], leaves: int, levels: int, above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """The proof of every leaf of a segment: the joined siblings before and after it, level by level.

    ``above`` is the proof of the segment's last node.
    """
    nodes, steps = np.array(log, object), [above]
    for level in reversed(range(levels)):
        row = nodes[log_places(level, leaves, levels)].tolist()
        runs = [row[k:k + ARITY] for k in range(0, len(row), ARITY)]
        steps = [[("".join(run[:k]), "".join(run[k + 1:])), *parent] for run, parent in zip(runs, steps)
                 for k in range(len(run))]
    return steps


def _build(table: pa.Table) -> pa.Table:
    table = table.sort_by("index")
    size = table["size"][0].as_py()
    log = append_log(table["digest"].to_pylist(), levels_of(len(table), size))
    return pa.table({"tree": table["tree"][:1], "segment": table["segment"][:1], "size": [size],
                     "nodes": pa.array([log], pa.list_(pa.string())), "top": [log[-1]]})


def _prove(members: pa.Table, segment: pa.Table) -> pa.Table:
    row = segment.select(["nodes", "size", "segment", "steps"]).to_pylist()[0]
    leaves = min(SEGMENT_LEAVES, row["size"] - row["segment"] * SEGMENT_LEAVES)
    above = [(step["before"], step["after"]) for step in row["steps"]]
    steps = leaf_steps(row["nodes"], leaves, levels_of(leaves, row["size"]), above)
    chosen = [steps[k % SEGMENT_LEAVES] for k in members["index"].to_pylist()]
    offsets = np.cumsum([0, *map(len, chosen)])
    before, after = ([step[side] for path in chosen for step in path] for side in (0, 1))
    pairs = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    found = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)
    return members.drop_columns(["segment"]).append_column("steps", found.cast(_STEP_TYPE))


def _segment():
    return F.floor(F.col("index") / SEGMENT_LEAVES).cast("long").alias("segment")


def write_log(leaves: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees over rows ``tree, index, size, digest``; returns the log's tiers and each ``tree``'s ``top``."""
    spark = leaves.sparkSession
    ship_package(spark)
    nodes, tiers, tops = leaves.select("tree", "index", "size", "digest"), [], []
    while not tiers or not nodes.isEmpty():
        path = f"{folder}/tier_{len(tiers)}"
        nodes.select("*", _segment()).groupBy("tree", "segment").applyInArrow(_build, _LOG).write.parquet(path)
        log = spark.read.schema(_LOG).parquet(path)
        tiers.append(log)
        tops.append(log.where(F.col("size") <= SEGMENT_LEAVES).select("tree", "top"))
        nodes = log.where(F.col("size") > SEGMENT_LEAVES).select(
            "tree", F.col("segment").alias("index"), F.ceil(F.col("size") / SEGMENT_LEAVES).alias("size"),
            F.col("top").alias("digest"))
    return tiers, reduce(DataFrame.unionByName, tops)


def read_proofs(members: DataFrame, tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Add ``steps``, the proof up to the dataset's root, to rows with a ``tree`` and ``index``.

    ``above`` holds the ``steps`` of each tree's root. Each segment of the log
    is read once, together with its members.
    """
    found = None
    for tier in reversed(range(len(tiers))):
        log = tiers[tier]
        last = log.where(F.col("size") <= SEGMENT_LEAVES).join(above.select("tree", "steps"), "tree")
        if found is not None:
            inner = log.where(F.col("size") > SEGMENT_LEAVES)
            last = last.unionByName(inner.join(found.select("tree", F.col("index").alias("segment"), "steps"), ["tree", "segment"]))
        rows = members if tier == 0 else tiers[tier - 1].where(F.col("size") > SEGMENT_LEAVES).select(
            "tree", F.col("segment").alias("index"))
        keyed = rows.select("*", _segment())
        schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields], f"steps {_STEPS}"])
        found = keyed.groupBy("tree", "segment").cogroup(last.groupBy("tree", "segment")).applyInArrow(
            lambda left, right: _prove(left, right) if len(left) else left.drop_columns(["segment"]).append_column(
                "steps", pa.array([], _STEP_TYPE)), schema)
    return found


def manifest(rows: DataFrame, group: str, folder: str) -> DataFrame:
    """Build the manifest of ``rows`` in the new ``folder``: each row with ``subroot``, ``root`` and ``steps``.

    ``rows`` are small: ``doc_id``, the ``leaf`` digest, the column ``group``
    and what else shall be kept; columns with the new names are replaced. Leaves ascend by ``doc_id`` (NULL first, equal
    ones by ``leaf``), groups bytewise (NULL first). An empty table has no root
    and gives no rows. Shared storage holds the log, so lost executors cost
    only their own tasks.
    """
    spark = rows.sparkSession
    rows = rows.drop("subroot", "root", "steps")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    keyed = rows.select(tree.alias("tree"), "doc_id", "leaf", F.struct(*rows.columns).alias("row"))
    leaves = materialize(in_order(keyed, "tree", "doc_id", "leaf"))
    tiers, tops = write_log(leaves.withColumnRenamed("leaf", "digest"), f"{folder}/groups")
    groups = materialize(in_order(tops.select(F.lit("").alias("tree"), F.col("tree").alias("_group"), F.col("top").alias("digest")),
                                  "tree", "_group"))
    top_tiers, root = write_log(groups, f"{folder}/dataset")
    start = root.select("tree", F.expr(f"CAST(array() AS {_STEPS})").alias("steps"))
    above = read_proofs(groups.drop("size"), top_tiers, start).select(
        F.col("_group").alias("tree"), F.col("digest").alias("subroot"), "steps")
    above = materialize(above.crossJoin(F.broadcast(root.select(F.col("top").alias("root")))))
    proofs = read_proofs(leaves.select("tree", "index", "row"), tiers, above)
    return proofs.join(above.drop("steps"), "tree").select("row.*", "subroot", "root", "steps")


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf's digest and its proof; equal to the dataset's if the row is unchanged."""
    return F.aggregate(steps, leaf, lambda so_far, step: F.sha2(F.concat(step["before"], so_far, step["after"]), 256))


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all siblings of a proof, level by level."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), ""), 256)
