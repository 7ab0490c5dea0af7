"""Token ids of made-up texts with odd signs against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from tideline.llm import merges, packing

SIGNS = [*"abAZzé ÀÉßÿ×÷ñ'\"_=,.;-<>|/7109 \n\t", "'s", "'t", "'ve", "́", "̸", "Σ", "σ", "İ", "中", "—", "…",
         "\xa0", "½", "²", "\x00", "\x1c", "\x85", "😀", "ʼ", "ﬁ", "<|endoftext|>"]


@pytest.mark.parametrize("block", [500, merges.BLOCK])
def test_same_ids_as_the_library(block, monkeypatch):
    from tokenizers import Tokenizer
    monkeypatch.setattr(packing, "BLOCK", block)
    monkeypatch.setattr(merges, "BLOCK", block)
    path, pick = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), random.Random(3)
    texts = ["", " ", "ha" * 4000, *("".join(pick.choices(SIGNS, k=pick.randrange(30))) for _ in range(5000)),
             *(" ".join("".join(pick.choices("etaoinshrdlu", k=pick.randrange(1, 15))) for _ in range(200)) for _ in range(50))]
    ids, sizes = packing.WordIds(path).encode_texts([t.encode() for t in texts])
    for text, got, expected in zip(texts, np.split(ids, np.cumsum(sizes)[:-1]),
                                   Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)):
        assert got.tolist() == expected.ids, text[:80]
