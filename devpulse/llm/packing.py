"""Pack tokenized documents into as few fixed-length training sequences as possible.

Pieces are dealt into hashed partitions, and each is packed by best-fit
decreasing. Dual feasible functions give a lower bound on the sequences that a
partition needs, which certifies its packing. Partitions that lie above their
bound give up all sequences with free space, certified ones only their emptiest;
these pieces meet in new partitions and are packed again.
"""

from __future__ import annotations

import math
import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from .tables import bucket_of, materialize, ship_package
from .tokens import END_ID, in_small_batches, word_encoder

# No column of a caller's table has this name.
_GIVEN = "_given_up_for_another_turn"
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(n_ids: int, max_tokens: int) -> list[tuple[int, int]]:
    """(start, stop) of each piece of a document; only the first may be shorter than ``max_tokens``."""
    first = n_ids % max_tokens or max_tokens
    stops = range(first, n_ids + 1, max_tokens)
    return [(max(0, stop - max_tokens) if stop > first else 0, stop) for stop in stops]


def token_pieces(documents: DataFrame, tokenizer: str, max_tokens: int = 1024, with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts, end each with id 2 and cut those that are longer than ``max_tokens``.

    ``tokenizer`` is the content of a tokenizer file. ``start`` counts the
    document's ids before the piece, ``ids_crc32`` covers the ids as
    little-endian 32-bit integers, and ``with_ids`` adds them as binary ``ids``.
    A NULL text counts as empty and gives the end id alone.
    """
    ship_package(documents.sparkSession)
    sent = documents.sparkSession.sparkContext.broadcast(tokenizer)
    end = END_ID.to_bytes(4, "little")

    def encode(batches):
        encoder = word_encoder(sent.value)
        for batch in in_small_batches(batches):
            found = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
            rows, ids = [], []
            for doc_id, body in zip(batch.column(0).to_pylist(), found):
                body += end
                for k, (a, b) in enumerate(cut_pieces(len(body) // 4, max_tokens)):
                    part = body[4 * a:4 * b]
                    rows.append((doc_id, k, a, b - a, zlib.crc32(part)))
                    if with_ids:
                        ids.append(part)
            columns = list(zip(*rows)) or [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            arrays = [pa.array(c, t) for c, t in zip(columns, types)] + [pa.array(ids, pa.binary())] * with_ids
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids)

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(encode, _PIECES + ", ids binary" * with_ids)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item, best-fit decreasing.

    Equal items are placed together: a bin chosen as the tightest stays the
    tightest until it can take no more of them.
    """
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free: list[list[np.ndarray]] = [[] for _ in range(capacity + 1)]
    sizes, starts = np.unique(-lengths[order], return_index=True)
    stops = [*starts[1:], len(order)]
    n_bins = 0
    for size, at, stop in zip((-sizes).tolist(), starts.tolist(), stops):
        room = size
        while at < stop:
            while room < capacity and not free[room]:
                room += 1
            if room >= capacity:  # no open bin fits: open as many as the rest needs
                room = capacity
                each = capacity // size
                some = np.arange(n_bins, n_bins + -(-(stop - at) // each))
                n_bins += len(some)
            else:
                each = room // size
                some = np.concatenate(free[room])
                free[room] = []
            full = min(len(some), (stop - at) // each)
            last = min(each, stop - at - full * each) if full < len(some) else 0
            placed = np.concatenate([np.repeat(some[:full], each), np.repeat(some[full:full + 1], last)])
            steps = np.concatenate([np.tile(np.arange(each), full), np.arange(last)])
            items = order[at:at + len(placed)]
            bins[items], offsets[items] = placed, capacity - room + steps * size
            at += len(placed)
            for left, which in ((room - each * size, some[:full]), (room - last * size, some[full:full + 1]),
                                (room, some[full + 1:])):
                if len(which) and left:
                    free[left].append(which)
            room = size
    return bins, offsets


def lower_bound(lengths: np.ndarray, capacity: int, steps: int = 12) -> int:
    """The fewest bins that any packing of ``lengths`` needs, by dual feasible functions.

    For each threshold t, items above capacity - t count as whole bins and
    items below t as nothing; then x becomes x, or the rounded multiple
    floor((k + 1) x / capacity) / k where that is not a whole number.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    x = np.arange(capacity + 1)
    t = np.arange(capacity // 2 + 1)[:, None]
    kept = np.where(x > capacity - t, capacity, np.where(x < t, 0, x))
    best = (kept @ count).max() / capacity
    for k in range(1, steps):
        scaled = (k + 1) * kept
        value = np.where(scaled % capacity == 0, kept / capacity, scaled // capacity / k)
        best = max(best, (value @ count).max())
    return math.ceil(best - 1e-6)


def _packer(names: list[str], max_tokens: int, turn: int, last: bool, alone: bool):
    """Packs one partition and marks the pieces it gives up for another turn."""
    def pack(key, table):
        table = table.select(names).sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table.column("length").to_numpy().astype(np.int64)
        bins, offsets = best_fit_decreasing(lengths, max_tokens)
        filled = np.bincount(bins, lengths).astype(np.int64)
        certified = len(filled) <= lower_bound(lengths, max_tokens)
        given = (filled < max_tokens) & (not last)
        if certified:
            given &= (np.arange(len(filled)) == filled.argmin()) & (not alone)
        ids = (turn << 60) + (key[0].as_py() << 32) + bins
        added = {"sequence_id": ids, "offset": offsets, "certified": np.full(len(bins), certified), _GIVEN: given[bins]}
        for name, values in added.items():
            table = table.append_column(name, pa.array(values))
        return table

    return pack


def pack_sequences(pieces: DataFrame, max_tokens: int = 1024, per_partition: int = 200_000, rounds: int = 4) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``certified`` to rows with ``doc_id``, ``piece`` and a ``length`` of 1 to ``max_tokens``.

    Offsets in a sequence run without gaps from 0. ``certified`` tells that the
    lower bound proves the sequence's partition to need no fewer sequences.
    Repeated rows are packed each on their own; other columns stay, those with
    the new names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset", "certified")
    ship_package(pieces.sparkSession)
    names, done = pieces.columns, []
    added = [StructField("sequence_id", LongType()), StructField("offset", LongType()),
             StructField("certified", BooleanType()), StructField(_GIVEN, BooleanType())]
    waiting = materialize(pieces)
    for turn in range(rounds):
        parts = max(1, math.ceil(waiting.count() / per_partition))
        # What one partition alone gives up is repacked once more; there is nobody else to exchange pieces with.
        last = turn == rounds - 1 or (parts == 1 and turn > 0)
        dealt = waiting.groupBy(bucket_of(parts, "doc_id", "piece", F.lit(turn)).alias("_dealt_to"))
        packed = materialize(dealt.applyInArrow(_packer(names, max_tokens, turn, last, parts == 1),
                                                StructType(pieces.schema.fields + added)))
        done.append(packed.where(~F.col(_GIVEN)).drop(_GIVEN))
        waiting = packed.where(_GIVEN).select(names)
        if last or waiting.isEmpty():
            break
    return reduce(DataFrame.unionByName, done)


def assemble(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and the token ``ids`` of each sequence, from packed pieces that carry their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    whole = F.aggregate(parts, F.lit(b""), lambda so_far, part: F.concat(so_far, part["ids"]))
    return packed.groupBy("sequence_id").agg(whole.alias("ids"))
