"""Periodic runs and manifests against brute force, languages by held-out accuracy. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from devpulse.llm import jobs, language, merkle, word_runs

ODD = ["", None, " ", "\n\t\x0b", "one", "a b " * 20, "\x00 " * 13, "É! " * 12, "word " * 30_000]


def _runs_by_comparison(words, min_length):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(min_length, 2 * period):
                found.setdefault((start, at + period), period)
            at += at == start
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda run: (run[0], run[2]))


def _repetitive(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 60))]
    if len(words) > 4 and rng.random() < 0.6:
        first = rng.randrange(len(words) - 2)
        period = rng.randint(1, max(1, (len(words) - first) // 2))
        words = [w if k < first else words[first + (k - first) % period] for k, w in enumerate(words)]
    return words + words[rng.randint(0, len(words)):]


@pytest.mark.parametrize("min_length", [2, 3, 5, 8, 12, 20])
def test_runs_equal_comparison_of_all_words(min_length):
    rng = random.Random(min_length)
    for _ in range(1500):
        words = _repetitive(rng)
        seen = {}
        numbers = np.array([seen.setdefault(w, k) for k, w in enumerate(words)], np.int64)
        start, end, period = word_runs.find_runs(numbers, min_length)
        assert list(zip(start, end - start, period)) == _runs_by_comparison(words, min_length), words


def test_runs_of_documents(spark):
    rng = random.Random(3)
    texts = [" ".join(map("w{}".format, _repetitive(rng))) for _ in range(200)] + ODD
    texts.append(texts[0])
    rows = [(k, "kept", t, 7) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, collapsed string, text string, _run int").repartition(3)
    found = {r.doc_id: r for r in word_runs.periodic_runs(docs).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = _runs_by_comparison(words, 12) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert [tuple(r) for r in found[k].runs] == runs and found[k]._run == 7
        assert found[k].collapsed == " ".join(w for at, w in enumerate(words) if at not in dropped)
    digests = {r.doc_id: r for r in jobs.run_digests(docs).collect()}
    last = digests[len(texts) - 2]
    assert (last.n_runs, last.start, last.length, last.period, last.exponent_milli) == (1, 0, 30_000, 1, 30_000_000)
    assert last.runs_sha256 == hashlib.sha256(b"0,30000,1\n").hexdigest()
    assert tuple(digests[200])[1:6] == (0, None, None, None, None)


def _syllables(rng, syllables, words):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


TONGUES = {"aa": ["ka", "ri", "mo", "tu"], "bb": ["sch", "en", "über", "lt"], "cc": ["ço", "ka", "ão", "nh"]}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    rows = [(k, lang, _syllables(rng, TONGUES[lang], 40)) for k, lang in enumerate(list(TONGUES) * 30)]
    rows += [(None, "aa", "ka ri"), (1, None, "zz"), (2, "bb", None)]
    return language.train_language_model(spark.createDataFrame(rows, "doc_id long, lang string, text string"))


def test_languages_of_unseen_and_mixed_documents(spark, model):
    rng = random.Random(9)
    rows = [(lang, 1.0, _syllables(rng, TONGUES[lang], rng.randint(5, 80))) for lang in list(TONGUES) * 40]
    rows += [("bb", 0.75, _syllables(rng, TONGUES["bb"], 150) + " " + _syllables(rng, TONGUES["aa"], 50))] * 2
    docs = spark.createDataFrame(rows, "languages string, share double, text string")
    found = language.identify_languages(docs.withColumnRenamed("languages", "truth"), model).collect()
    assert len(found) == len(rows)
    assert np.mean([r.languages[0].lang == r.truth for r in found]) > 0.98
    mixed = [r for r in found if r.share < 1]
    for r in mixed:
        assert [x.lang for x in r.languages] == ["bb", "aa"] and abs(r.languages[0].share - r.share) < 0.08
    assert all(abs(sum(x.share for x in r.languages) - 1) < 1e-9 for r in found)


def test_languages_of_odd_texts_and_tables(spark, model):
    docs = spark.createDataFrame([(t, 1) for t in [*ODD, "12 34!"]], "text string, lang int")
    found = language.identify_languages(docs, model).collect()
    assert [len(r.languages) > 0 for r in found] == [False] * 4 + [True, True, False, True, True, False]
    empty = docs.limit(0).selectExpr("1L AS doc_id", "text", "'x' AS lang")
    nothing = language.train_language_model(empty)
    assert nothing.languages == [] and language.identify_languages(empty, model).count() == 0
    assert all(r.languages == [] for r in language.identify_languages(docs, nothing).collect())


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_sha(*levels[-1][k:k + 8]) for k in range(0, len(levels[-1]), 8)])
    return levels


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 65, 512, 513, 4096])
def test_log_places_address_all_nodes(leaves):
    for size in (leaves, 9000):
        levels = merkle.levels_of(leaves, size)
        row = [str(k) for k in range(leaves)]
        log = merkle.append_log(row, levels)
        for level in range(levels + 1):
            assert [log[k] for k in merkle.log_places(level, leaves, levels)] == row
            row = [_sha(*row[k:k + 8]) for k in range(0, len(row), 8)]


def test_manifest_equals_a_tree_built_in_memory(spark, scratch):
    groups = [None, "", "a", "z", "é"]
    rows = [(k if k % 97 else None, groups[min(k % 7, 4)], _sha(str(k % 9001)), k % 3) for k in range(9100)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, size int").repartition(5)
    found = merkle.manifest(docs, "lang", f"file://{scratch}/manifest").collect()
    assert len(found) == len(rows)
    trees = {g: _levels([r[2] for r in sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))])
             for g in groups}
    root = _levels([trees[g][-1][0] for g in groups])[-1][0]
    assert {(r.lang, r.subroot, r.root) for r in found} == {(g, trees[g][-1][0], root) for g in groups}
    for r in found[::37]:
        digest = r.leaf
        for step in r.steps:
            digest = _sha(step.before, digest, step.after)
        assert digest == root


def test_changed_rows_fail_against_the_manifest(spark):
    rows = [(1, "s", "en", 1, "A", "A"), (2, None, None, None, None, None), (3, "s", "en", 3, "Ab", "ab"),
            (3, "s", "en", 3, "Ab", "Ab"), (4, "s", "de", 0, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, received string")
    found = jobs.checked_manifest(docs).orderBy("doc_id", "verified").collect()
    assert [r.verified for r in found] == [True, True, False, True, False]
    assert found[0].leaf == _sha("1:1", "1:s", "2:en", "1:1", "1:A") and found[1].leaf == _sha("1:2", "-", "-", "-", "-")
    single = jobs.checked_manifest(docs.where("doc_id = 1")).collect()[0]
    assert single.leaf == single.subroot == single.root and single.proof_sha256 == _sha("")
    assert jobs.checked_manifest(docs.limit(0)).count() == 0


def test_leaf_of_long_text_counts_bytes(spark):
    text = "é" * 200_000
    row = spark.range(1).select(merkle.leaf_digest(F.lit(text)).alias("leaf")).first()
    assert row.leaf == _sha(f"400000:{text}")
