"""A document quality classifier on supervised subword embeddings.

Words, pairs of neighbouring words and character trigrams are hashed into
buckets with a learned vector each. A document is the average of its features'
vectors; a softmax layer turns it into class probabilities. Stochastic gradient
descent in NumPy fits both on a bounded sample of labelled documents.

The layer is linear, so a fitted model reduces to one number per bucket, and
scoring a document means averaging these numbers over its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .tables import ship_package
from .word_hashes import mix, word_hashes

BUCKETS = 1 << 18
_BATCH_CHARS = 1 << 20


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every feature of ``texts``, and the text that it belongs to."""
    codes = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "replace"), "<u4")
    ends = np.cumsum([len(t) + 1 for t in texts])
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    split = np.zeros(len(codes), bool)
    split[ends - 1] = True
    words, starts = word_hashes(codes, blank | split)
    owner = np.searchsorted(ends, starts, side="right")
    # A pair is hashed from the difference of its words, so any word that is said twice in a row is the same feature.
    pairs, same = mix(words[1:] - words[:-1] + np.uint64(77)), owner[1:] == owner[:-1]
    c = codes.astype(np.uint64)
    grams = (c[:-2] * np.uint64(0x9E3779B97F4A7C15) + c[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
             + c[2:] * np.uint64(0x165667B19E3779F9))
    inside = ~(split[:-2] | split[1:-1] | split[2:])
    text_of = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))[:-2]
    hashed = np.concatenate([words, pairs[same], grams[inside]])
    return (hashed >> np.uint64(46)).astype(np.int64), np.concatenate([owner, owner[1:][same], text_of[inside]])


def _slices(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of about a million characters, or one longer text."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > _BATCH_CHARS:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def fit(texts: list[str], labels: list[int], dim: int = 8, epochs: int = 6, rate: float = 40.0, seed: int = 5) -> np.ndarray:
    """Fit the embeddings; returns one weight per bucket and, last, the bias towards label 1."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    layer, bias = rng.uniform(-1 / dim, 1 / dim, (2, dim)).astype(np.float32), np.zeros(2, np.float32)
    rows = []
    for text, label in zip(texts, labels):
        buckets, counts = np.unique(_features([text])[0], return_counts=True)
        if len(buckets):
            rows.append((buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32), label))
    steps, step = epochs * len(rows), 0
    for _ in range(epochs):
        for k in rng.permutation(len(rows)):
            buckets, shares, label = rows[k]
            pace = rate * (1 - step / steps)
            step += 1
            mean = shares @ vectors[buckets]
            z = layer @ mean + bias
            error = np.exp(z - z.max())
            error /= error.sum()
            error[label] -= 1
            back = error @ layer
            layer -= 0.01 * pace * np.outer(error, mean)
            bias -= 0.001 * pace * error
            vectors[buckets] -= pace * np.outer(shares, back)
    side = layer[1] - layer[0]
    return np.append(vectors @ side, bias[1] - bias[0]).astype(np.float32)


def score(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each text."""
    found = []
    for run in _slices(texts):
        buckets, owner = _features(run)
        total = np.bincount(owner, weights[buckets], len(run))
        found.append(total / np.maximum(1, np.bincount(owner, minlength=len(run))))
    z = np.concatenate(found or [np.empty(0)]) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(z, -60, 60)))


def train_quality_model(labels: DataFrame, documents: DataFrame, most: int = 6000) -> np.ndarray:
    """Fit on the texts of at most ``most`` labelled documents, chosen by a hash of their ids.

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1), ``documents`` holds
    ``doc_id`` and ``text``. Other labels and ids without a document are
    ignored. With nothing to learn from, every document scores one half.
    """
    ship_package(documents.sparkSession)

    def run(batches):
        texts, labels = [], []
        for batch in batches:
            texts += [t or "" for t in batch.column(0).to_pylist()]
            labels += batch.column(1).to_pylist()
        if texts:
            yield pa.RecordBatch.from_arrays([pa.array([fit(texts, labels).tobytes()], pa.binary())], ["weights"])

    chosen = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality").repartition(1).sortWithinPartitions("text", "quality")
    found = sample.mapInArrow(run, "weights binary").collect()
    return np.frombuffer(found[0].weights, np.float32) if found else np.zeros(BUCKETS + 1, np.float32)


def score_documents(documents: DataFrame, weights: np.ndarray, name: str = "score") -> DataFrame:
    """Add the column ``name``, from 0 to 1, to documents with a ``text``; it replaces one of that name.

    A NULL text counts as empty; other columns stay as they are. Rows are
    scored one by one, so repeated rows stay.
    """
    ship_package(documents.sparkSession)
    sent = documents.sparkSession.sparkContext.broadcast(weights)
    others = documents.drop(name)
    at = others.columns.index("text")

    def run(batches):
        for batch in batches:
            found = score([t or "" for t in batch.column(at).to_pylist()], sent.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*batch.schema.names, name])

    return others.mapInArrow(run, StructType([*others.schema.fields, StructField(name, DoubleType())]))
