"""Corpus operators against plain-Python versions, on small made-up rows with odd cases."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tideline.llm import (language, mixing, neighbours, packing, passages, sharding, simhash, sketches, toxicity, warc)
from tideline.llm.arrow import pieces
from tideline.operators.graph import connected_components
from tideline.workspace import run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, row string, size string"


def texts() -> list[str | None]:
    """Invented texts: shared passages, copies, near copies, no words, one very long, nulls."""
    pick = random.Random(5)
    words = [f"w{i}é" for i in range(3000)]
    some = lambda n: " ".join(pick.choice(words) for _ in range(n))
    passage, long = some(60), some(30_000)
    found = [some(pick.randrange(5, 120)) for _ in range(40)]
    found += [f"{some(20)}\n{passage}\t{some(15)}" for _ in range(5)] + [f"{passage} {some(3)} {passage}"]
    found += [found[0]] * 4 + [found[1] + " end", found[1].upper()] + [long, None, None, "", " \n ", "one", " x"]
    return found


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 4}", "r", None) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows + [rows[3], (None, "no id", "s1", None, "x")], DOCS).repartition(5).cache()


def words(text):
    return WORD.findall(text or "")


@pytest.mark.parametrize("cell_bytes", [3_000, passages.CELL_BYTES])
def test_repeated_passages(docs, cell_bytes):
    rows = docs.collect()
    windows = Counter(tuple(w[i:i + 35]) for w in (words(r.text) for r in rows) for i in range(len(w) - 34))
    expected = Counter()
    for r in rows:
        w = words(r.text)
        gone = [False] * len(w)
        for i in range(len(w) - 34):
            if windows[tuple(w[i:i + 35])] > 1:
                gone[i:i + 35] = [True] * 35
        expected[r.doc_id, " ".join(x for x, g in zip(w, gone) if not g), len(w), sum(gone), r.row, r.size] += 1
    got = passages.remove_repeats(docs, "text", [F.col("doc_id")], cell_bytes=cell_bytes).collect()
    assert Counter((r.doc_id, " ".join(words(r.text)), r.n_words, r.n_removed, r.row, r.size) for r in got) == expected
    before = {r.doc_id: r.text for r in rows}
    assert all(r.text == before[r.doc_id] for r in got if not r.n_removed)


def test_near_duplicates(spark, docs):
    def fingerprint(text):
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [simhash_word(" ".join(w[i:i + 4])) for i in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    from xxhash import xxh64_intdigest
    simhash_word = lambda s: xxh64_intdigest(s.encode(), seed=42)
    prints = simhash.fingerprints(docs, "text", [F.col("doc_id")])
    got = simhash.near_duplicates(prints, "doc_id").collect()
    rows = [(r.doc_id, fingerprint(r.text)) for r in docs.collect()]
    reach = {f: {g for _, g in rows if (f ^ g).bit_count() <= 4} for _, f in rows}
    while any(len(new := set().union(*(reach[g] for g in s))) > len(s) and not s.update(new) for s in reach.values()):
        pass
    expected = Counter((i, f, min((j for j, g in rows if g in reach[f] and j is not None), default=None)) for i, f in rows)
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got) == expected
    kept = simhash.keep_one(docs, "text", "doc_id")
    groups = {r.root for r in got}
    assert kept.count() == len(groups) and kept.columns == docs.columns


def test_small_tiles_find_the_same_links(spark):
    pick = random.Random(1)
    base = [pick.getrandbits(63) for _ in range(20)]
    prints = {b ^ sum(1 << pick.randrange(60) for _ in range(pick.randrange(4))) for b in base for _ in range(10)}
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    whole, cut = (sorted(map(tuple, connected_components(simhash.links(df, 4, tile)).collect())) for tile in (4096, 3))
    assert whole == cut and whole


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(200, 260)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_shards(docs):
    order = [F.col("doc_id"), F.col("text")]
    rows = sharding.shard_rows(docs, 4, order).collect()
    by_shard = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    again = sharding.shard_rows(docs.repartition(3), 4, order).collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, again))


@pytest.mark.parametrize("n", [1, 2, 3, 10, 97, 1000])
def test_permutation(spark, n):
    got = spark.range(n).select(sharding.permuted(F.col("id"), F.lit(n).cast("long"))).collect()
    assert sorted(r[0] for r in got) == list(range(n))


def test_mix(docs):
    sized = docs.withColumn("words", mixing.word_count(F.col("text")))
    plan = mixing.mix(sized, F.col("source"), F.col("words"), [F.col("doc_id"), F.col("text")])
    rows = plan.collect()
    sizes = Counter()
    for r in rows:
        sizes[r.source] += r.words
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, left, free = {}, 1.5 * sum(sizes.values()), set(sizes)
    while full := {s for s in free if weight[s] * left / sum(weight[x] for x in free) >= 2 * sizes[s]}:
        target.update({s: 2 * sizes[s] for s in full})
        left, free = left - sum(2 * sizes[s] for s in full), free - full
    target.update({s: weight[s] * left / sum(weight[x] for x in free) for s in free})
    taken = Counter()
    for r in rows:
        taken[r.source] += r.taken
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
        assert r.taken <= 2 * r.words and r.taken == sum(p.words for p in r.passes)
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    ordered = mixing.training_order(plan, "text", ["doc_id", "text"]).collect()
    assert sum(len(words(r.text)) for r in ordered) == sum(taken.values())


def test_packing(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for r in docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
        for i in range(0, len(ids), 512):
            part = ids[i:i + 512]
            expected[r.doc_id, i // 512, i, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    got = packing.pack(packing.token_pieces(docs, "doc_id", "text", path, 512, with_ids=True), 512).collect()
    assert Counter((r.key, r.piece, r.start, r.length, r.ids_crc32) for r in got) == expected
    places = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places.get(r.sequence_id, 0) and len(r.ids) == r.length
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 512 and len(places) <= -(-sum(places.values()) // 512) + 1


def test_packed_corpus_holds_its_tokens(spark, docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = Counter((*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1) for r in docs.collect())
    parts = {}
    for r in corpus_pipeline.packed(spark, docs.select("doc_id", "text"), "").collect():
        parts.setdefault(r.sequence_id, []).append((r.offset, r.ids))
    sequences = [[i for _, ids in sorted(p) for i in ids] for p in parts.values()]
    assert max(map(len, sequences)) <= 4096
    assert Counter(i for s in sequences for i in s) == Counter(i for ids in expected.elements() for i in ids)
    whole = {tuple(ids) for p in parts.values() for _, ids in p}
    assert all(ids in whole for ids in expected if len(ids) <= 4096)


def test_fingerprints_estimate_similarity(docs):
    rows = docs.withColumn("edited", F.concat(F.substring("text", 1, 300), F.lit(" other words here")))
    found = sketches.with_fingerprints(rows, {"text": "f", "edited": "g"}).withColumn("near", sketches.likeness("f", "g"))
    errors = []
    for r in found.collect():
        a, b = Counter(words(r.text)), Counter(words(r.edited))
        if a and b:
            errors.append(r.near - (a & b).total() / (a | b).total())
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.1
    by_text = {}
    assert all(by_text.setdefault(r.text or "", r.f) == r.f for r in found.collect())


def test_fingerprints_tell_long_texts_apart():
    """Texts of many made-up words: two without a common one, and one that shares half of its words."""
    a, b = ([f"{c}{i}" for i in range(50_000)] for c in "ab")
    prints = sketches.sketch(pa.array([" ".join(t) for t in (a, b, a[:25_000] + b[:25_000])]), 256)
    assert (prints[0] == prints[1]).mean() < 0.02
    assert (prints[0] == prints[2]).mean() == pytest.approx(1 / 3, abs=0.1)


def test_language(spark):
    """Two invented languages that use different syllables."""
    pick = random.Random(3)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ei"]}
    line = lambda s: " ".join("".join(pick.choice(syllables[s]) for _ in range(3)) for _ in range(12))
    rows = [(i, line(s), s) for i in range(60) for s in syllables] + [(99, None, "aa"), (98, "12 !", "aa"), (97, "x", None)]
    df = spark.createDataFrame(rows, "id long, text string, lang string")
    known = language.profiles(df.where("id < 30"), "text", "lang")
    got = language.identify(df, "text", [F.col("id"), F.col("lang")], known).collect()
    assert all(r.lang_pred == r.lang for r in got if r.id < 90) and all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in got if r.id > 97} == {"und"}
    assert {r.lang_pred for r in language.identify(df, "text", [F.col("id")], {}).collect()} == {"und"}


def test_equal_texts_are_fingerprinted_once(monkeypatch):
    seen, sketch = [], sketches.sketch
    monkeypatch.setattr(sketches, "sketch", lambda texts, samples: (seen.extend(texts.to_pylist()), sketch(texts, samples))[1])
    first, second = ["a b c", None, "d é", "a b c"], ["d é", "a b c", "a b d", ""]
    got = sketches.fingerprints([pa.array(first), pa.array(second)])
    assert sorted(seen) == ["", "a b c", "a b d", "d é"]
    for texts, found in zip((first, second), got):
        assert found.to_pylist() == [x.tobytes().hex() for x in sketch(pa.array(texts)).astype(">u2")]


def test_toxicity_on_unseen_texts(spark):
    """Made-up texts; two invented words stand for insults."""
    pick = random.Random(4)
    plain = lambda: [f"word{pick.randrange(300)}" for _ in range(pick.randrange(5, 60))]
    rows = []
    for i in range(900):
        toxic = int(i % 6 == 0)
        text = plain() + [pick.choice(["Grobnak!", "zulwort"])] * toxic
        pick.shuffle(text)
        rows.append((i, " ".join(text), "aa", toxic))
    df = spark.createDataFrame(rows + [(5000, None, None, None), (5001, "", "aa", 0)], "id long, text string, lang string, toxic int")
    model = toxicity.train(toxicity.examples(df, "text", df.where("id < 600"), "id", "toxic", "lang"))
    got = toxicity.scored(df, "text", [F.col("id"), F.col("toxic")], model).where("id >= 600").collect()
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in got]) > 0.97
    none = toxicity.train(toxicity.examples(df, "text", df.where("toxic = 0"), "id", "toxic", "lang"))
    assert none is None and toxicity.scored(df, "text", [F.col("id")], none).where("score = 0").count() == df.count()


def test_toxicity_sample_is_bounded_in_words(spark, monkeypatch):
    """Made-up texts: 20 of 10 words and 20 of 1000. All of them teach, in parts of about 3500 words."""
    rows = [(i, "word " * (10, 1000)[i % 2], "aa", i % 3 % 2) for i in range(40)]
    df = spark.createDataFrame(rows, "id long, text string, lang string, toxic int")
    found = toxicity.examples(df, "text", df, "id", "toxic", "lang")
    sizes = lambda rows: Counter(len(r.words) // 8 for r in rows.collect())
    assert sizes(found) == {10: 20, 1000: 20}
    dealt = []
    monkeypatch.setattr(toxicity, "average", lambda model, rows, parts, seed: dealt.append((sizes(rows), parts)))
    toxicity.train(found, part_words=3500)
    seen = sizes(found.where("not held"))
    assert dealt == [(seen, -(-sum(n * k for n, k in seen.items()) // 3500))]


def test_rows_among_keys(spark):
    rows = spark.range(20000).select(F.col("id").alias("key"))
    keys = spark.createDataFrame([(i,) for i in [*range(0, 20000, 40), 7, 7, None]], "key int")
    got = {r.key for r in toxicity.among(rows, keys).collect()}
    assert got >= {*range(0, 20000, 40), 7} and len(got) < 5000
    assert not toxicity.among(rows, keys.where("key < 0")).count()


def test_toxicity_learns_from_every_label(spark):
    """Made-up texts; each of 60 invented insults is in few of them, so no part of the texts has them all."""
    pick = random.Random(5)
    rows = []
    for i in range(2400):
        toxic = int(i % 4 == 0)
        text = [f"word{pick.randrange(300)}" for _ in range(pick.randrange(5, 60))] + [f"{i // 4 % 60}grobnak"] * toxic
        pick.shuffle(text)
        rows.append((i, " ".join(text), "aa", toxic))
    df = spark.createDataFrame(rows, "id long, text string, lang string, toxic int")
    found = toxicity.examples(df, "text", df.where("id < 1800"), "id", "toxic", "lang")
    uses = Counter(w for _, text, _, _ in rows[:1800] for w in set(text.split()) if len(w) > toxicity.STEM)
    counts = Counter(r.texts for r in toxicity.word_counts(found).collect())
    assert not Counter(uses.values()) - counts
    model = toxicity.train(found, part=100)
    got = toxicity.scored(df, "text", [F.col("id"), F.col("toxic")], model).where("id >= 1800").collect()
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in got]) > 0.97


@pytest.mark.parametrize("factor,least", [(1.0, 1.0), (neighbours.FACTOR, 0.9)])
def test_nearest(spark, factor, least):
    random_rows = np.random.default_rng(2).normal(size=(1500, 8)).round(3) * np.linspace(0.5, 2, 1500)[:, None].round(2)
    vectors = [v.tolist() for v in random_rows]
    vectors[100:400] = [vectors[100]] * 300  # one very common vector
    odd = [(5000, None), (5020, [0.0] * 8), (5040, [float("nan")] * 8), (5060, [None] * 8), (5080, []), (None, vectors[0])]
    df = spark.createDataFrame([*enumerate(vectors), *odd], "id long, v array<double>")
    got = {}
    for r in neighbours.nearest(df, "id", "v", F.col("id") % 50 == 0, 10, factor, shard=400).collect():
        got.setdefault(r.query, {})[r["rank"]] = r.id
    x, hits = np.array(vectors), 0
    for q in range(0, 1500, 50):
        score = (x * x[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1500), -score)) if i != q][:10]
        hits += len(set(best) & set(got[q].values()))
        assert factor < 1 or [got[q][k] for k in range(1, 11)] == best
    assert set(got) == set(range(0, 1500, 50)) and hits >= least * 300


def test_nearest_ties_go_to_the_smaller_key(spark):
    """All binary vectors of ten places: many different ones have the same score."""
    vectors = np.random.default_rng(6).permutation(np.arange(1, 1024))[:, None] >> np.arange(10) & 1
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.astype(float).tolist())], "id long, v array<double>")
    got = {}
    for r in neighbours.nearest(df, "id", "v", F.col("id") % 100 == 0, 10, 1.0, shard=400).collect():
        got.setdefault(r.query, {})[r["rank"]] = r.id
    for q in range(0, 1023, 100):
        order = np.lexsort((np.arange(1023), -(vectors @ vectors[q])))
        assert [got[q][k] for k in range(1, 11)] == [i for i in order if i != q][:10]


def test_warc_round_trip(spark):
    html = ["<p>a</p>", "<p>b é</p>", "<p>a</p>", None, "", "WARC/1.1\r\n\r\n", "x" * 300_000]
    pages = spark.createDataFrame([(i, f"http://e.org/ {i}\r\n", h) for i, h in enumerate(html)] + [(9, None, "<p>a</p>")],
                                  "page_id long, url string, html string")
    warc.register(spark)
    folder = run_folder(spark, "test-warc")
    warc.page_records(pages, "page_id", "url", "html").write.format("warc").mode("append").save(folder)
    archive = spark.read.format("warc").load(folder).withColumn("id", warc.page_key(F.col("record_id")))
    got = {r.id: r for r in archive.collect()}
    assert {i for i, r in got.items() if r.record_type == "revisit"} == {2, 4, 9}
    assert got[9].refers_to == "<urn:page:0>" and got[4].refers_to == "<urn:page:3>"
    for i, text in [*enumerate(html), (9, "<p>a</p>")]:
        data = (text or "").encode()
        assert got[i].payload_bytes == len(data)
        assert got[i].payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert got[i].payload == (None if got[i].record_type == "revisit" else data)
    assert archive.where("record_type = 'revisit'").count() == 3
    assert spark.read.format("warc").option("payload", "false").load(folder).where("payload IS NOT NULL").count() == 0


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    order = [F.col("doc_id")]
    assert passages.remove_repeats(none, "text", order).count() == 0
    assert simhash.keep_one(none, "text", "doc_id").count() == 0
    assert sharding.shard_rows(none, 4, order).count() == 0
    assert mixing.mix(none, F.col("source"), F.lit(1), order).count() == 0
    assert packing.pack(packing.token_pieces(none, "doc_id", "text", path)).count() == 0
    assert sketches.with_fingerprints(none, {"text": "f"}).count() == 0
    assert language.profiles(none, "text", "source") == {}
    assert neighbours.nearest(spark.createDataFrame([], "id long, v array<float>"), "id", "v", F.lit(True)).count() == 0


def test_texts_come_in_small_blocks():
    """A worker holds the arrays of half a megabyte of text at a time, unless one text is longer."""
    texts = ["a" * 100_000] * 12 + ["b" * 700_000, None, "c"]
    blocks = [b.column("text").to_pylist() for b in pieces([pa.RecordBatch.from_pydict({"text": texts})], "text")]
    assert [t for b in blocks for t in b] == texts
    assert all(len(b) == 1 or sum(len(t or "") for t in b) <= 500_000 for b in blocks)
