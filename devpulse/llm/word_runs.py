"""Periodic runs: stretches of a text in which a sequence of words repeats back to back.

A dictionary of basic factors names every stretch of 1, 2, 4, ... words, equal
stretches alike; a stretch's name comes from those of its halves, so only
halves that repeat need naming. Successive occurrences of a stretch of L words
that lie less than 2L apart propose periods: the distance to the next one, and
where equal distances form an arithmetic progression, the distance to the first
one behind its end. Each proposal is extended in both directions, by the same
names, as far as its period holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from .tables import ship_package

_SLICE_BYTES = 4 << 20
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _name_repeats(keys: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name the stretches at the places ``at`` by their ``keys``; those that occur only once get -1.

    Returns the names by place and, of the named ones, place and name, sorted by name and place.
    """
    order = np.argsort(keys, kind="stable")
    at, keys = at[order], keys[order]
    new = np.append(True, keys[1:] != keys[:-1])[:len(at)]
    repeats = ~(new & np.append(new[1:], True)[:len(at)])
    at, group = at[repeats], np.cumsum(new)[repeats]
    names = np.full(n + 1, -1)
    names[at] = group
    return names, at, group


def _proposals(at: np.ndarray, group: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods, below 2 * ``span``, that successive occurrences of stretches of ``span`` words propose."""
    gaps = np.where(group[1:] == group[:-1], at[1:] - at[:-1], 0)
    # For each occurrence, the end of the progression of equal gaps that starts with its own.
    ends = np.append(np.flatnonzero(gaps[1:] != gaps[:-1]) + 1, len(gaps))
    end = ends[np.searchsorted(ends, np.arange(len(gaps)), side="right")] if len(gaps) else np.empty(0, np.int64)
    inside = end < len(gaps)
    behind = np.zeros(len(gaps), np.int64)
    beyond = end[inside]
    behind[inside] = np.where(gaps[beyond] > 0, at[beyond + 1] - at[:-1][inside], 0)
    near = (gaps > 0) & (gaps < 2 * span)
    behind[~near | (behind >= 2 * span)] = 0
    places = np.concatenate([at[:-1][near], at[:-1][behind > 0]])
    periods = np.concatenate([gaps[near], behind[behind > 0]])
    order = np.lexsort((places, periods))
    places, periods = places[order], periods[order]
    # Neighbouring places that propose the same period lie in the same run.
    first = np.ones(len(places), bool)
    first[1:] = (places[1:] != places[:-1] + 1) | (periods[1:] != periods[:-1])
    return places[first], periods[first]


def find_runs(words: np.ndarray, min_length: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of all runs in a sequence of word numbers below its length.

    A run has at least ``min_length`` words and two periods, and can't be
    extended. Sorted by start, then period.
    """
    n, span = len(words), 1
    levels, places, periods = [], [], []
    names, at, group = _name_repeats(words, np.arange(n), n)
    while len(at):
        levels.append(names)
        # From about half the least length on, every shorter period shows as a distance as well.
        if 4 * span > min_length:
            found = _proposals(at, group, span)
            places.append(found[0])
            periods.append(found[1])
        at = np.sort(at[names[np.minimum(at + span, n)] >= 0])
        names, at, group = _name_repeats(names[at] * n + names[at + span], at, n)
        span *= 2
    if not places:
        return (np.empty(0, np.int64),) * 3
    place, period = np.concatenate(places), np.concatenate(periods)
    end, start = place.copy(), place.copy()
    for level in reversed(range(len(levels))):
        names, span = levels[level], 1 << level
        left, right = names[np.minimum(end, n)], names[np.minimum(end + period, n)]
        end += span * ((left == right) & (left >= 0))
    for level in reversed(range(len(levels))):
        names, span = levels[level], 1 << level
        left = np.where(start >= span, names[start - span], -1)
        start -= span * ((left == names[start - span + period]) & (left >= 0))
    end += period
    long = end - start >= np.maximum(min_length, 2 * period)
    runs = np.unique(np.stack([start[long], end[long], period[long]], axis=1), axis=0)
    # A stretch found with several periods has the smallest one; the others are its multiples.
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    return tuple(runs[np.lexsort((runs[:, 2], runs[:, 0]))].T)


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words left when each run keeps its first period only."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join([words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def _texts_with_runs(texts: list[bytes | None], min_length: int) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """For each text its runs as (start, length, period), and the text without their repeats."""
    split, numbers, starts, n = [], [], [], 0
    for text in texts:
        words = (text or b"").split()
        seen: dict[bytes, int] = {}
        # A word's number is the place of its first occurrence in its text, so texts share no numbers.
        numbers.append(np.fromiter(map(seen.setdefault, words, count(n)), np.int64, len(words)))
        split.append(words)
        starts.append(n)
        n += len(words)
    start, end, period = find_runs(np.concatenate(numbers), min_length)
    cuts = np.searchsorted(start, [*starts, n]).tolist()
    rows = list(zip(start.tolist(), (end - start).tolist(), period.tolist()))
    for k, words in enumerate(split):
        runs = [(a - starts[k], length, p) for a, length, p in rows[cuts[k]:cuts[k + 1]]]
        yield runs, _collapsed(words, runs) if runs else b" ".join(words)


def _slices(texts: list[bytes | None]) -> Iterator[list[bytes | None]]:
    """Runs of texts of a few megabytes, or one longer text."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text or b"") > _SLICE_BYTES:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text or b"")
    if run:
        yield run


def periodic_runs(documents: DataFrame, min_length: int = 12) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to documents with a ``text``; columns of these names are replaced.

    Words are what ASCII white space separates, numbered from 0. ``runs`` lists
    every run's ``start``, ``length`` and smallest ``period`` in words, by start
    and period. ``collapsed`` is the text with the first period of each run
    only, words joined by one space. A NULL text counts as empty. Rows are
    treated one by one, so repeated rows stay.
    """
    ship_package(documents.sparkSession)
    others = documents.drop("runs", "collapsed")
    at = others.columns.index("text")

    def run(batches):
        for batch in batches:
            texts = batch.column(at).cast(pa.binary()).to_pylist()
            found = [pair for part in _slices(texts) for pair in _texts_with_runs(part, min_length)]
            runs = pa.array([[dict(zip(("start", "length", "period"), r)) for r in runs] for runs, _ in found], _RUNS)
            collapsed = pa.array([text for _, text in found], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, runs, collapsed], [*batch.schema.names, "runs", "collapsed"])

    added = StructType.fromDDL("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return others.mapInArrow(run, StructType([*[StructField(f.name, f.dataType) for f in others.schema.fields], *added.fields]))
