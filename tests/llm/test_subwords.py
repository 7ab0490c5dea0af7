"""Subword tokens against the sentencepiece library, on made-up texts with odd cases."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tideline.llm import merges, subwords


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=path)


def texts(library) -> list[str]:
    pick = random.Random(8)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.vocab_size())]
    blanks = lambda: " " * pick.randrange(70)
    return (["", " ", "ﬁ Ǻ Å", "a\tb\r\n\nc", "▁x ▁▁ y", "<s>hi</s> <0x41>", "\x00a", "日本語😀 ͸", "ab" * 9000, " " * 40_000 + "x",
             "日本" * 3000, "".join(pick.choice("qwertyuiopasdfghjkl") for _ in range(5000))]
            + ["".join(pick.choice(pieces) for _ in range(pick.randrange(1, 12))) for _ in range(3000)]
            + ["".join(pick.choice("ab=- _") for _ in range(pick.randrange(60))) for _ in range(2000)]
            + [pick.choice(["ab", "aba", "ha", "=", "-=", "lo"]) * pick.randrange(1, 200) for _ in range(300)]
            + [blanks() + pick.choice(["a", "Qé", "\n", "", "1"]) + blanks() for _ in range(500)])


@pytest.mark.parametrize("block", [1000, merges.BLOCK])
def test_same_tokens_as_the_library(path, library, block, monkeypatch):
    monkeypatch.setattr(merges, "BLOCK", block)
    made = texts(library)
    words = subwords.Subwords(path)
    ids, sizes = words.encode_texts([t.encode() for t in made])
    for text, got in zip(made, np.split(ids, np.cumsum(sizes)[:-1])):
        assert got.tolist() == library.encode(text, add_bos=True, add_eos=True), text[:80]
        assert words.decode(got).decode() == library.decode(got.tolist())


def test_rows(spark, path, library):
    """Nulls, repeated rows, keys named like new columns, an empty table."""
    rows = [(1, "one two", "x"), (1, "one two", "x"), (2, None, "y"), (None, "", None)]
    df = spark.createDataFrame(rows, "id long, text string, ids string")
    keys = [F.col("id"), F.col("ids")]
    got = subwords.tokenized(df, F.col("text"), keys, path)
    assert got.columns == ["id", "n_tokens", "ids", "decoded"]
    expected = [(i, np.array(library.encode(t or "", add_bos=True, add_eos=True), "<u4").tobytes(), t or "") for i, t, _ in rows]
    by_row = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(((r.id, bytes(r.ids), r.decoded) for r in got.collect()), key=by_row) == expected
    assert {len(r.ids) == 4 * r.n_tokens for r in got.collect()} == {True}
    assert subwords.tokenized(df.limit(0), F.col("text"), keys, path).count() == 0
