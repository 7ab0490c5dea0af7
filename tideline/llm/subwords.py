"""Subword tokens of a SentencePiece BPE model, for all words of a block of texts at once.

Such a model joins the two neighbouring symbols whose piece has the best score, the leftmost
first, until no two can be joined. `merges` does that for all words at once. Words are cut where no piece of the vocabulary holds the two
characters on either side, so nothing could ever be joined across a cut, and each different
word of a block is worked out once.

Models must leave texts as they are but for blanks (normalization `identity`, a blank put in
front of a text) and must fall back to bytes; others are refused.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tideline.llm.arrow import map_texts, utf8
from tideline.llm import merges
from tideline.llm.merges import Merges, in_blocks
from tideline.llm.rolling import ranges

BLANK = "▁"
#: Ids decoded at a time.
DECODED = 250_000


class Subwords:
    """Pieces of a model file and how they are joined. Symbols are piece ids.

    Characters without a piece of their own have the symbol `other` and are written as bytes.
    """

    loaded: dict[str, Subwords] = {}

    @classmethod
    def of(cls, path: str) -> Subwords:
        """The worker's own copy, kept from task to task."""
        if path not in cls.loaded:
            cls.loaded[path] = cls(path)
        return cls.loaded[path]

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        if model.normalize(f" ﬁ  Å　") != f"{BLANK * 2}ﬁ{BLANK * 2}Å　":
            raise ValueError(f"{path} changes texts before it cuts them into pieces")
        everything = range(model.vocab_size())
        self.begin, self.end, self.other = model.bos_id(), model.eos_id(), model.vocab_size()
        self.zero_byte = model.piece_to_id("<0x00>")
        if not model.is_byte(self.zero_byte) or any(map(model.is_unused, everything)):
            raise ValueError(f"{path} does not write unknown characters as bytes, or has pieces that it does not use")
        plain = [i for i in everything if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
        pieces = {model.id_to_piece(i).replace(BLANK, " "): i for i in plain}
        surface = {i: piece.encode() for piece, i in pieces.items()}
        surface |= {self.zero_byte + i: bytes([i]) for i in range(256)}
        self.sizes = np.array([len(surface.get(i, b"")) for i in everything])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.surface = np.frombuffer(b"".join(surface.get(i, b"") for i in everything), np.uint8)

        self.letters = np.full(0x110000, self.other, np.int32)
        #: Whether some piece holds one byte right before another.
        self.joined = np.zeros((256, 256), bool)
        score = np.array([model.get_score(i) for i in everything])
        rank = np.zeros(len(everything), int)
        rank[plain] = np.unique(-score[plain], return_inverse=True)[1]
        pairs = {}
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
            code = np.frombuffer(piece.encode(), np.uint8)
            self.joined[code[:-1], code[1:]] = True
            for cut in range(1, len(piece)):
                left, right = pieces.get(piece[:cut]), pieces.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left, right] = int(rank[i]), i
        self.joined[:, 0x80:0xC0] = True  # a character is never cut
        self.merges = Merges(pairs)
        #: Size of the longest piece of blanks, where the first blanks of a long run always become
        #: that piece: blanks are joined after all else, from left to right, and so many make one.
        self.blanks = 0
        blanks = {len(piece): i for piece, i in pieces.items() if not piece.strip(" ")}
        run = np.full(max(blanks, default=0), self.letters[32])
        if {score[i] for n, i in blanks.items() if n > 1} == {score[plain].min()} and self.merges.merged(
                run, np.zeros(len(run), int)).sum() == 1:
            self.blanks = len(run)

    def cuts(self, data: np.ndarray, heads: np.ndarray) -> np.ndarray:
        """Whether a word starts at each byte of texts that start at `heads`.

        Of a long run of blanks each longest piece is a word, as that is what it ends up as.
        """
        found = np.ones(len(data), bool)
        np.logical_not(self.joined[data[:-1], data[1:]], out=found[1:])
        found[heads[heads < len(data)]] = True
        if self.blanks:
            inner = np.flatnonzero((data[1:] == 32) & (data[:-1] == 32) & ~found[1:]) + 1
            if len(inner):
                first = np.diff(inner, prepend=-1) > 1
                starts = inner[first] - 1
                found[inner[(inner - starts[np.cumsum(first) - 1]) % self.blanks == 0]] = True
        return found

    def encode(self, data: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of UTF-8 texts that lie one after another, and how many each text has.

        `heads` are the texts' first bytes, with the length of `data` at the end.
        """
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(heads) - 1, np.int64)
        edges = np.r_[np.flatnonzero(self.cuts(data, heads)), len(data)]
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])
        words = words.dictionary_encode()
        ids, sizes = self.encode_words(words.dictionary)
        index = words.indices.to_numpy()
        firsts = np.searchsorted(edges, heads)
        total = np.r_[0, np.cumsum(sizes[index])]
        return ids[ranges((np.cumsum(sizes) - sizes)[index], sizes[index])], np.diff(total[firsts])

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of different words, one word after another, and how many each has."""
        edges = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2], np.uint8)[edges[0]:edges[-1]]
        codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        begins = np.flatnonzero((data & 0xC0) != 0x80)  # first byte of each character
        word = np.searchsorted(edges - edges[0], begins, side="right") - 1
        symbols = self.letters[codes]
        kept = self.merges.merged(symbols, word)
        symbols, begins, word = symbols[kept], begins[kept], word[kept]
        unknown = symbols == self.other
        sizes = np.ones(len(symbols), np.int64)
        sizes[unknown] = 1 + (data[begins[unknown]] >= 0xC0).astype(int) + (data[begins[unknown]] >= 0xE0) + (
            data[begins[unknown]] >= 0xF0)
        ids = np.repeat(symbols, sizes)
        ids[np.repeat(unknown, sizes)] = data[ranges(begins[unknown], sizes[unknown])].astype(np.int32) + self.zero_byte
        return ids, np.bincount(word, weights=sizes, minlength=len(words)).astype(np.int64)

    def encode_texts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts with their begin and end, and how many each text has."""
        texts = [b" " + t.replace(BLANK.encode(), b" ") if t else t for t in texts]
        found, sizes = in_blocks(texts, self.blocks, self.encode)
        ends = np.cumsum(sizes + 2)
        ids = np.empty(ends[-1], np.int32)
        ids[ends - 1], ids[ends - sizes - 2] = self.end, self.begin
        ids[ranges(ends - sizes - 1, sizes)] = found
        return ids, sizes + 2

    def decode(self, ids: np.ndarray) -> bytes:
        """What the ids of one text stand for: the pieces without the blank in front of the text."""
        found = [self.surface[ranges(self.starts[part], self.sizes[part])].tobytes()
                 for part in (ids[i:i + DECODED] for i in range(0, len(ids), DECODED))]
        return b"".join(found).removeprefix(b" ")

    def blocks(self, text: bytes) -> Iterator[bytes]:
        """A text in blocks that end where a word does; most texts are one block."""
        data, start, size = np.frombuffer(text, np.uint8), 0, merges.BLOCK
        while len(text) - start > size:
            last = int(np.flatnonzero(self.cuts(data[start:start + size], np.zeros(1, int)))[-1])
            if last:
                yield text[start:start + last]
                start, size = start + last, merges.BLOCK
            else:
                size *= 2
        yield text[start:]


def tokenized(df: DataFrame, text: Column, keys: list[Column], model: str) -> DataFrame:
    """(keys, n_tokens, ids, decoded) for each row, begin and end ids included.

    `ids` holds them as little-endian unsigned 32-bit integers, and `decoded` is the text that
    they stand for: the text itself, but that U+2581 becomes a blank. `model` is the path of a model
    file that every executor can open. A null text counts as empty. Rows that repeat are rows of
    their own, and keys with the name of a new column give way to it.
    """
    def both(texts: pa.Array) -> list[pa.Array]:
        words = Subwords.of(model)
        ids, sizes = words.encode_texts(utf8(texts))
        parts = np.split(ids.astype("<u4"), np.cumsum(sizes)[:-1])
        return [pa.array(sizes, pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary()),
                pa.array([words.decode(p) for p in parts], pa.binary()).cast(pa.string())]

    return map_texts(df, text, keys, "n_tokens long, ids binary, decoded string", both)
