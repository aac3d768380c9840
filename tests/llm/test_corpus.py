"""Corpus operators against brute force, exact round trips and held-out accuracy. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from functools import lru_cache
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from devpulse.llm import (chat_format, html_text, packing, quality, sharding, source_mixing, text_dedup, token_records,
                          vector_dedup, vector_search)
from devpulse.llm.tokens import WordEncoder, default_tokenizer, tokenizer_text

ODD = ["", None, " ", "\n\t", "one", "One", "a  b\n\n c  ", "<|endoftext|> x", "it's É!! ###", "word " * 3000, "\x00 nul"]
DOCS = "doc_id long, text string, source string, text_a string, _part int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    made = [" ".join(rng.choices(words, k=rng.randint(5, 90))) for _ in range(60)]
    for text in made[:25]:  # near copies, some of copies
        parts = text.split(" ")
        parts[rng.randrange(len(parts))] = "changed"
        made.append(" ".join(parts))
    return made + made[:5] + made[:5] + ODD


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "a", "b", "c"][i % 4] if i % 3 else "a", "extra", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@lru_cache
def _tokenizer(name):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(default_tokenizer(name))


def _ids(name, text):
    return np.array(_tokenizer(name).encode(text or "", add_special_tokens=False).ids + [2], "<u4")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_ids_equal_whole_text_ids(name, texts):
    rng = random.Random(6)
    parts = ["a", "B", "é", "ª", "µ", "ß", "İ", "ς", "中", "e\u0301", "don't", "x.", "y!?", "z's", " ", "  ", "\t", "\n", ".", "1", "_", "×"]
    odd = [t or "" for t in texts] + ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)]
    for most_pieces in (900_000, 10):  # with room for all words, and forgetting them between calls
        encoder = WordEncoder(tokenizer_text(default_tokenizer(name)), most_pieces=most_pieces)
        found = encoder.encode(odd[:1000]) + encoder.encode(odd[1000:])
        for text, ids in zip(odd, found):
            assert np.array_equal(np.frombuffer(ids, "<u4"), _ids(name, text)[:-1])


def test_chat_examples_read_back(spark):
    rows = [(1, 0, "system", "be <|end|> kind"), (1, 1, "user", "</s>[INST] hi"), (1, 2, "assistant", "[\\INST] é"),
            (1, 3, "assistant", None), (1, 4, "user", "bye"), (2, None, None, None), (2, 0, "user", "<\\|says|>"),
            (3, 0, "assistant", "<|turn|>"), (3, 0, "assistant", "<|turn|>")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("conv", chat_format.F.lit(1))
    examples = chat_format.prefix_target_examples(df)
    assert examples.where("conv_id = 1").count() == 3  # two replies and the turns after them
    found = {r.conv_id: r for r in chat_format.transcript_digests(examples).collect()}
    for conv in (1, 2, 3):
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        said = "".join(t for r, t in turns if r == "assistant")
        assert found[conv].n_turns == len(turns) and found[conv].loss_chars == len(said)
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert found[conv].loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert chat_format.transcript_digests(chat_format.prefix_target_examples(df.limit(0))).count() == 0


def test_mix_meets_targets(spark, docs):
    rows = source_mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    again = {r.doc_id: r.taken for r in source_mixing.mix_sources(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.taken for r in rows}
    by_source = {}
    for r in rows:
        by_source.setdefault((r.source_size, r.target), []).append(r)
        assert r.taken <= 2 * r.size
    for (_, target), members in by_source.items():
        assert abs(sum(r.taken for r in members) - target) <= max(r.size for r in members)
    assert abs(sum(t for _, t in by_source) - 1.5 * sum(s for s, _ in by_source)) < 1e-6 * sum(s for s, _ in by_source)
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_targets_computed_by_hand(spark):
    rows = [(k, " ".join(["word"] * 10), "a" if k < 10 else "b" if k < 16 else None) for k in range(20)]
    found = source_mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    # 300 of 200 words by the weights 3, 1, 2: 150, 50 and 100. The last stops at twice its 40 words; 20 are left for the others.
    sizes = {100: 165.0, 60: 55.0, 40: 80.0}
    assert {r.source_size: r.target for r in found} == sizes
    for size, target in sizes.items():
        assert abs(sum(r.taken for r in found if r.source_size == size) - target) < 10


def test_packing_is_gapless_and_keeps_ids(docs, texts):
    pieces = packing.token_pieces(docs, tokenizer_text(default_tokenizer("byte_bpe_50k.json")), 64, with_ids=True)
    packed = packing.pack_sequences(pieces, 64, per_partition=200)
    rows = sorted(packed.collect(), key=lambda r: (r.sequence_id, r.offset))
    place = {}
    for r in rows:
        assert r.offset == place.get(r.sequence_id, 0)
        place[r.sequence_id] = r.offset + r.length
    assert max(place.values()) <= 64
    lengths = np.array([r.length for r in rows])
    assert packing.lower_bound(lengths, 64) <= len(place) <= 1.05 * packing.lower_bound(lengths, 64) + 1
    for i, text in enumerate(texts):
        assert b"".join(r.ids for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)) == _ids("byte_bpe_50k.json", text).tobytes()
    whole = {r.sequence_id: len(r.ids) // 4 for r in packing.assemble(packed).collect()}
    assert whole == place
    assert packing.pack_sequences(pieces.limit(0)).count() == 0


@pytest.mark.parametrize("lengths, certified", [([6, 4, 5, 5, 10], True), ([5, 4, 4, 3, 2, 2], False)])
def test_one_partition_is_certified_or_repacked(spark, lengths, certified):
    rows = spark.createDataFrame([(k, 0, n, "kept") for k, n in enumerate(lengths)], "doc_id long, piece int, length long, _part string")
    found = packing.pack_sequences(rows, 10).collect()
    assert {r.certified for r in found} == {certified} and {r._part for r in found} == {"kept"}
    assert sorted(r.length for r in found) == sorted(lengths)


def test_best_fit_packing_equals_item_by_item_packing():
    rng = np.random.default_rng(1)
    for _ in range(60):
        sizes = rng.integers(1, rng.integers(2, 101), rng.integers(1, 200))
        rooms = []
        for size in sorted(sizes.tolist(), reverse=True):
            fit = [i for i, room in enumerate(rooms) if room >= size]
            at = min(fit, key=rooms.__getitem__) if fit else len(rooms)
            rooms[at:at + 1] = [(rooms[at] if fit else 100) - size]
        assert packing.best_fit_decreasing(sizes, 100)[0].max() + 1 == len(rooms)
        assert sharding.best_fit_decreasing(sizes.tolist(), 100)[1] == len(rooms)


def test_shards_are_even_and_keep_equal_texts_together(docs, texts):
    rows = sharding.shard_documents(docs.where("doc_id < 95"), shards=4).collect()
    sizes, slots, shard_of = {}, {}, {}
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
        assert shard_of.setdefault(text, r.shard) == r.shard
    assert len(rows) == 95 and max(sizes.values()) - min(sizes.values()) < 0.05 * max(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("copies", [250, 500, 1000])
def test_a_large_group_leaves_the_other_shards_even(spark, copies):
    rows = [(i, "same text" if i < copies else f"text {i:04}") for i in range(copies + 1000)]
    sizes = [0] * 8
    for r in sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        sizes[r.shard] += r.size
    large, *others = sorted(sizes, reverse=True)
    assert large == 10 * copies and min(others) >= 0.95 * max(others)


def test_items_of_half_a_shard_or_more_are_dealt_evenly():
    assert sorted(np.bincount(sharding.deal_evenly([10] * 9, 8), minlength=8)) == [1] * 7 + [2]
    sizes = [100] * 9 + [1] * 300
    filled = np.bincount(sharding.deal_evenly(sizes, 8), sizes, 8)
    assert filled.max() == 200 and sorted(filled)[0] >= 140


def test_token_records_round_trip(spark, docs, texts):
    folder = token_records.new_folder(spark, "records-test")
    index = token_records.write_token_records(docs, folder, tokenizer_text(default_tokenizer("word_bpe_49k.json")))
    start = 0
    for i, r in enumerate(token_records.read_token_records(index, folder).orderBy("doc_id").collect()):
        ids = _ids("word_bpe_49k.json", texts[i])
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (i, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    one = index.where("doc_id = 50").first()
    path = folder.removeprefix("file://").removeprefix("file:") + "/" + one.file
    with open(path, "rb") as f:  # a shuffled read
        f.seek(one.offset)
        assert int.from_bytes(token_records.read_record(f)[:8], "little") == 50
    with open(path, "rb") as f:
        data = bytearray(f.read())
    data[20] ^= 1
    import io
    with pytest.raises(ValueError):
        token_records.read_record(io.BytesIO(bytes(data)))


def _shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("small_list", [64, 1])
def test_near_duplicates_equal_brute_force(docs, texts, small_list):
    sets, group = [_shingles(t, 4) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = text_dedup.near_duplicates(docs, width=4, small_list=small_list, block=16).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in found} == {
        i: (g, len(sets[i]), g == i) for i, g in enumerate(group)}


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 8))
    rows = [v.tolist() for v in np.concatenate([base, base[:30] + 0.1 * rng.standard_normal((30, 8)), base[:9]])]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, [float("inf")] * 8, []]
    data = [(i, v, i % 2 if i != 4 else None) for i, v in enumerate(rows + odd)]
    df = spark.createDataFrame(data, "vec_id long, embedding array<float>, label int")
    unit = np.array(rows, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    cos = unit @ unit.T
    found = vector_search.nearest_vectors(df, df.where("vec_id % 5 = 0"), relax=1.0, shard_rows=40, query_rows=7).collect()
    for q in range(0, len(rows), 5):
        best = sorted((i for i in range(len(rows)) if i != q), key=lambda i: (-round(cos[q, i], 12), i))[:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == best
    got = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(df, leaf_rows=30, spill=0.2, trees=12).collect()}
    assert len(got) == len(data)
    linked = [sum(j != i and data[i][2] is not None and data[i][2] == data[j][2] and cos[i, j] >= 0.93 for j in range(len(rows)))
              for i in range(len(rows))] + [0] * len(odd)
    assert all(got[i].n_links <= n for i, n in enumerate(linked))
    assert sum(r.n_links for r in got.values()) >= 0.95 * sum(linked) > 0
    assert vector_dedup.near_duplicate_vectors(df.limit(0)).count() == 0
    assert vector_search.nearest_vectors(df.limit(0), df.limit(0)).count() == 0


def test_queries_repeated_for_every_shard_are_not_broadcast(spark):
    rng = np.random.default_rng(6)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.standard_normal((200, 4)))], "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(df, df.where("vec_id % 5 = 0"), shard_rows=20)
    assert len(found.collect()) == 200
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_groups_larger_than_a_leaf_keep_all_links(spark):
    rng = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x, axis=1)[:, None]
    rows = unit(rng.standard_normal((3000, 64)))
    rows[:1000] = unit(rows[0] + 0.23 * rows[:1000])
    rows[1000:1300] = unit(rows[1300:1600] + 0.3 * unit(rng.standard_normal((300, 64))))
    rows = unit(rows.astype(np.float32).astype(float))
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(rows)], "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(df, leaf_rows=100).collect()}
    assert [got[i].n_links for i in range(3000)] == ((rows @ rows.T >= 0.93).sum(axis=1) - 1).tolist()
    assert {got[i].component_id for i in range(1000)} == {0} and got[0].n_links > 900


def test_quality_on_held_out_documents(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(500)]
    text = lambda good: " ".join(rng.choices(words, k=40)) if good else " ".join([rng.choice(words)] * 20 + [rng.choice(words) + "!!"] * 20)
    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(600)]
    df = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 400] + [(5000, 1), (3, None)], "doc_id long, quality int")
    scored = {r.doc_id: r.score for r in quality.score_documents(df, quality.train_quality_model(labels, df)).collect()}
    assert np.mean([(scored[i] >= 0.5) == q for i, _, q in rows[400:]]) > 0.97
    assert all(0 <= s <= 1 for s in scored.values()) and len(scored) == 602


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=x>Menu</a></nav>"
            "<div class='ad'>Buy now, friends.</div><article><h1>A &amp; B</h1><p><b>First\n  line.<br>More<p>Second, line.</p>"
            "</article><div id='comments'><p>Nice post, thanks.</p></div><footer>&copy; me</footer></body></html>")
    plain = "<body><ul><li><a>x</a></ul><div><p>Some long text, with commas, here.</p><p>And more of it.</p></div></body>"
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", plain), (5, "u", "<"), (5, "u", "just text")]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in found] == ["A & B\nFirst line. More\nSecond, line.", "", "",
                                       "Some long text, with commas, here.\nAnd more of it.", "<", "just text"]
    assert all(r.n_chars == len(r.text) for r in found)


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'><article>{}</article></div>",
    "<div class='content has-sidebar'>{}</div>",
    "<div class='sidebar-layout'><main>{}</main></div><div>Some rights reserved.</div>",
    "<article class='post comments-open'>{}</article>",
    "<article class='post sponsored'>{}<div class='related'><p>Read this too.</p></div></article>",
    "<main><article>{}</article><div id='comments'><article class='comment'><p>" + "I disagree, at length. " * 50 + "</p></article></div></main>"])
def test_names_of_wrappers_do_not_hide_the_article(page):
    text = "<h1>Title</h1><p>A first sentence, and some more.</p><p>A second one, which is longer than the first.</p>"
    assert html_text.main_text(f"<body>{page.format(text)}</body>") == (
        "Title\nA first sentence, and some more.\nA second one, which is longer than the first.")


def test_headers_inside_an_article_belong_to_it():
    for header in ("<header class='entry-header'><h1>Title</h1></header>", "<div class='post-header'><h1>Title</h1></div>"):
        page = f"<body><header>Site</header><article>{header}<p>A sentence, and some more.</p></article></body>"
        assert html_text.main_text(page) == "Title\nA sentence, and some more."


@pytest.mark.parametrize("page", [
    "<aside><article><p>A teaser.</p></article></aside><div>{}</div>",
    "<div class='sidebar'><article><p>A teaser.</p></article></div><div>{}</div>",
    "<!-- <main> --><script>var a = '<article>';</script><div>{}</div>",
    "<div>{}</div><div><article><a href='x'>A linked teaser.</a></article></div>"])
def test_a_teaser_does_not_replace_the_text(page):
    text = "<p>A first sentence, and some more.</p><p>A second one, which is longer than the first.</p>"
    assert html_text.main_text(f"<body>{page.format(text)}</body>") == (
        "A first sentence, and some more.\nA second one, which is longer than the first.")


def test_linked_references_inside_an_article_stay():
    page = ("<body><ul><li><a href='/'>Home</a></ul><article><p>A sentence, and some more of it.</p><ul><li><a href='x'>First source</a>"
            "<li><a href='y'>Second source</a></ul></article></body>")
    assert html_text.main_text(page) == "A sentence, and some more of it.\nFirst source\nSecond source"


def test_pipeline_stages_take_rows_with_repeated_or_missing_ids_one_by_one(spark):
    ids = [None] * 10 + [7] * 10 + list(range(100, 120))
    rows = [(i, " ".join(f"w{n}x{k}" for k in range(10)), "a") for n, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs.unionByName(docs), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(rows, key=str)
    mixed = [tuple(r) for r in corpus_pipeline.mix(spark, docs, "").collect()]
    assert len(mixed) == 60 and {mixed.count(r) for r in rows} == {1, 2}


def test_pipeline_stages_keep_columns_of_any_name(spark):
    names = ["quality", "_row", "row_key", "_score", "score", "_copy", "_copies", "copies", "component_id", "length", "_part"]
    rows = [(k, f"text {k} of some words", "en", "ab"[k % 2], 9, *range(len(names))) for k in range(30)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} int" for n in names)
    docs = spark.createDataFrame(rows, schema)
    folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/clashing"
    spark.createDataFrame([(k, k % 2) for k in range(30)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert {tuple(r)[5:] for r in kept.collect()} <= {tuple(range(len(names)))}
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert corpus_pipeline.pack(spark, docs, folder).count() == 30
    assert corpus_pipeline.pack(spark, docs.limit(0), folder).count() == 0
