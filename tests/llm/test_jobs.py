"""Jobs over a folder of tables: columns, digests and held-out splits against plain Python.

Documents and labels are made up for the test.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from tideline.llm import jobs


def digest(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    pick = random.Random(12)
    some = lambda n: " ".join(f"w{pick.randrange(2000)}" for _ in range(n))
    passage = some(50)
    found = [some(pick.randrange(1, 90)) for _ in range(60)] + [f"{some(9)}\n{passage} {some(5)}." for _ in range(4)]
    return dict(enumerate([*found, found[0], found[0], None, "", " \t", "é ü", some(9000)]))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, ("aa", "bb", None)[i % 3], ("x", "y", None)[i % 3], len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i in texts], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def test_shards(spark, folder, texts):
    rows = jobs.sharded_documents(spark, folder).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_without_repeats(spark, folder, texts):
    words = {i: (t or "").split() for i, t in texts.items()}
    seen = {}
    for w in words.values():
        for at in range(len(w) - 34):
            key = tuple(w[at:at + 35])
            seen[key] = seen.get(key, 0) + 1
    for r in jobs.documents_without_repeats(spark, folder).collect():
        w = words[r.doc_id]
        gone = {n for at in range(len(w) - 34) if seen[tuple(w[at:at + 35])] > 1 for n in range(at, at + 35)}
        kept = " ".join(x for n, x in enumerate(w) if n not in gone)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(w), len(gone), digest(kept))


def test_tokens(spark, folder, texts):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=jobs.tokenizer_file("piece_bpe_32k.model"))
    for r in jobs.tokenized_documents(spark, folder).collect():
        ids = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), digest(np.array(ids, "<u4").tobytes()))
        assert r.decoded_sha256 == digest(library.decode(ids))


def test_packing(spark, folder, texts):
    from tokenizers import Tokenizer
    library, filled = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), {}
    rows = jobs.packed_documents(spark, folder).collect()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        ids = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1][r.start:r.start + r.length]
        assert r.start == 4096 * r.piece and len(ids) == r.length
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert {r.doc_id for r in rows} == set(texts) and max(filled.values()) <= 4096


def test_near_duplicates(spark, folder, texts):
    found = {r.doc_id: r for r in jobs.near_duplicate_documents(spark, folder).collect()}
    assert set(found) == set(texts) and all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in found.values())
    for i, r in found.items():
        alike = [j for j, s in found.items() if (int(s.fingerprint, 16) ^ int(r.fingerprint, 16)).bit_count() <= 4]
        assert r.component_id <= min(alike) and all(found[j].component_id == r.component_id for j in alike)


def test_held_out_documents(spark, folder, texts):
    remainder = lambda i, n: zlib.crc32(str(i).encode()) % n
    rated = jobs.toxic_documents(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in rated} == {i: remainder(i, 5) == 0 for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rated)
    named = jobs.document_languages(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in named} == {i: remainder(i, 3) == 1 for i in texts}
    assert {r.lang_pred for r in named if not re.search(r"[^\W\d_]", texts[r.doc_id] or "")} == {"und"}
