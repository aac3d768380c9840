"""Languages of documents that may mix several: proportions by expectation-maximisation.

Training counts hashed letter trigrams per language. A word's likelihood in a
language is the product of its trigrams' shares there. A document counts as a
mixture: each word comes from one language of a set, and
expectation-maximisation finds their proportions. The set is the one with the
largest penalised likelihood: the rarest language goes as long as what it
explains is worth less than one plus half the logarithm of the number of words.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from .quality import _slices
from .tables import ship_package

BUCKETS = 1 << 16
_LEAST = 1e-30
_SHARES = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))


class LanguageModel(NamedTuple):
    """Languages in order, and the logarithm of each trigram bucket's share in each of them."""

    languages: list[str]
    log_shares: np.ndarray  # buckets x languages


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the trigram around each letter; per word the number of its first trigram, and its text.

    Whatever isn't a letter counts as the edge of a word.
    """
    texts = [t.lower() for t in texts]
    codes = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "replace"), "<u4")
    letter = _is_letter()[codes]
    codes = np.where(letter, codes, np.uint32(0))
    hashed = codes * np.uint32(0x9E3779B1)
    hashed[1:] += codes[:-1] * np.uint32(0x85EBCA77)
    hashed[:-1] += codes[1:] * np.uint32(0xC2B2AE3D)
    hashed ^= hashed >> np.uint32(15)
    hashed *= np.uint32(0x2C1B3C6D)
    starts = letter.copy()
    starts[1:] &= ~letter[:-1]
    at, words = np.flatnonzero(letter), np.flatnonzero(starts)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return (hashed[at] >> np.uint32(16)).astype(np.int64), np.searchsorted(at, words), np.searchsorted(ends, words, "right")


def _mixture(word: np.ndarray, first: np.ndarray, allowed: np.ndarray, turns: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the ``allowed`` languages in each text, and the log-likelihood they reach.

    ``word`` holds each word's likelihood by language, ``first`` the first word of each text.
    """
    n = np.diff(first, append=len(word))
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(turns):
        weight = word * np.repeat(share, n, axis=0)
        weight /= weight.sum(axis=1, keepdims=True)
        share = np.add.reduceat(weight, first) / n[:, None]
    reached = np.log((word * np.repeat(share, n, axis=0)).sum(axis=1))
    return share, np.add.reduceat(reached, first)


def _best_sets(word: np.ndarray, first: np.ndarray, turns: int) -> np.ndarray:
    """Proportions of the languages of each text's best set, 0 for the others."""
    n = np.diff(first, append=len(word))
    price = np.log(n) / 2 + 1
    alone = np.add.reduceat(np.log(word), first)
    best, texts = alone.argmax(axis=1), np.arange(len(first))
    share = np.zeros((len(first), word.shape[1]))
    share[texts, best] = 1
    if word.shape[1] == 1:
        return share
    mixed, reached = _mixture(word, first, np.ones_like(share), turns)
    # No set of several languages explains a text better than all of them do.
    left = np.flatnonzero(reached - price > alone[texts, best])
    if not len(left):
        return share
    chosen = np.isin(np.repeat(texts, n), left)
    word, n, price = word[chosen], n[left], price[left]
    first = np.cumsum(n) - n
    mixed, reached, allowed = mixed[left], reached[left], np.ones((len(left), share.shape[1]), bool)
    open_ = np.ones(len(left), bool)
    while open_.any():
        rows = np.flatnonzero(open_)
        fewer = allowed[rows]
        fewer[np.arange(len(rows)), np.where(fewer, mixed[rows], np.inf).argmin(axis=1)] = False
        words = np.isin(np.repeat(np.arange(len(n)), n), rows)
        found, value = _mixture(word[words], np.cumsum(n[rows]) - n[rows], fewer, turns)
        better = value + price[rows] >= reached[rows]
        taken = rows[better]
        allowed[taken], mixed[taken], reached[taken] = fewer[better], found[better], value[better]
        open_[rows] = better & (fewer.sum(axis=1) > 1)
    share[left] = mixed
    return share


def proportions(texts: list[str], model: LanguageModel, turns: int = 12) -> np.ndarray:
    """The share of each of the model's languages in each text; all 0 for a text without letters."""
    found = [np.zeros((0, len(model.languages)))]
    for run in _slices(texts):
        shares = np.zeros((len(run), len(model.languages)))
        buckets, words, owner = _trigrams(run)
        if len(words) and model.languages:
            logs = np.add.reduceat(model.log_shares[buckets], words)
            likelihood = np.maximum(np.exp(logs - logs.max(axis=1, keepdims=True)), _LEAST)
            with_words, first = np.unique(owner, return_index=True)
            shares[with_words] = _best_sets(likelihood, first, turns)
        found.append(shares)
    return np.concatenate(found)


def train_language_model(documents: DataFrame, per_language: int = 2000, most_languages: int = 500) -> LanguageModel:
    """Learn from the whole texts of about ``per_language`` documents of each ``lang``, chosen by a hash of their ids.

    ``documents`` holds ``doc_id``, ``text`` and ``lang``; rows without text or
    language are ignored. Of more than ``most_languages`` values, those with the
    most documents are learned, which bounds the model's size. The texts are
    counted where they are; only the counts are gathered.
    """
    ship_package(documents.sparkSession)
    usable = documents.where("text is not null and lang is not null")
    sizes = usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages)
    even = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) * F.col("count") < F.lit(per_language << 20)
    sample = usable.join(F.broadcast(sizes), "lang").where(even).select("lang", "text")

    def count(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            names, codes = np.unique(np.array(batch.column(0).to_pylist(), object), return_inverse=True)
            for k, name in enumerate(names):
                seen = np.zeros(BUCKETS, np.int64)
                for run in _slices([t for t, c in zip(texts, codes) if c == k]):
                    seen += np.bincount(_trigrams(run)[0], minlength=BUCKETS)
                held = np.flatnonzero(seen)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(held), pa.string()), pa.array(held), pa.array(seen[held])],
                                                 ["lang", "bucket", "n"])

    def logs(table):
        seen = np.full(BUCKETS, 0.1)
        seen[table["bucket"].to_numpy()] += table["n"].to_numpy()
        return pa.table({"lang": table["lang"][:1], "logs": [np.log(seen / seen.sum()).astype(np.float32).tobytes()]})

    counts = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = sorted(counts.groupBy("lang").applyInArrow(logs, "lang string, logs binary").collect())
    shares = [np.frombuffer(row.logs, np.float32) for row in found]
    return LanguageModel([row.lang for row in found], np.stack(shares, axis=1) if found else np.zeros((BUCKETS, 0), np.float32))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``languages`` to documents with a ``text``: each language of its mixture with its share, largest first.

    It replaces a column of that name; equal shares go by name. The list is
    empty for a NULL text, one without letters, and if nothing was learned.
    Rows are treated one by one, so repeated rows stay.
    """
    ship_package(documents.sparkSession)
    sent = documents.sparkSession.sparkContext.broadcast(tuple(model))
    others = documents.drop("languages")
    at = others.columns.index("text")

    def run(batches):
        known = LanguageModel(*sent.value)
        for batch in batches:
            lists = []
            for shares in proportions([t or "" for t in batch.column(at).to_pylist()], known):
                held = np.flatnonzero(shares)
                held = held[np.argsort(-shares[held], kind="stable")]
                lists.append([{"lang": known.languages[k], "share": float(shares[k])} for k in held])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, _SHARES)], [*batch.schema.names, "languages"])

    added = StructType.fromDDL("languages array<struct<lang:string,share:double>>")
    return others.mapInArrow(run, StructType([*[StructField(f.name, f.dataType) for f in others.schema.fields], *added.fields]))
