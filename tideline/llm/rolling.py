"""Hashes of words and of runs of words, for all places of a block of texts at once.

A polynomial over 64-bit integers gives the hash of any run from two prefix sums. Bytes and
words are first replaced by random-looking numbers, and results are mixed once more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Words hashed in one go; their bytes bound the size of the tables of powers.
BLOCK = 100_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number replaced by another, all bits depending on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    found = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=found[1:])
    return found


class Polynomial:
    """Run hashes with one odd base; the tables of its powers grow as needed."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def runs(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of values[start:end] for each pair."""
        n = len(values) + 1
        if n > len(self.up):
            size = 1 << n.bit_length()
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)], dtype=np.uint64)
                                  for b in (self.base, self.inverse))
        sums = np.zeros(n, np.uint64)
        np.cumsum(values * self.up[:n - 1], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.down[starts])


LETTERS = Polynomial(0xD1342543DE82EF95)
PASSAGES = (Polynomial(0xAF251AF3B0F025B5), Polynomial(0x9FB21C651E98DF25))


class Words:
    """The words of a column of texts, one after another.

    `starts` and `ends` are byte positions in `data`; document i has the words from
    `first[i]` up to `first[i + 1]`. Null texts have none. `table` replaces each byte by
    another one first.
    """

    def __init__(self, texts: pa.Array, table: np.ndarray | None = None):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        whole = texts.buffers()[2]
        data = np.frombuffer(whole, np.uint8)[offsets[0]:offsets[-1]] if whole else np.empty(0, np.uint8)
        data = data if table is None else table[data]
        self.data, self.offsets = data, offsets - offsets[0]
        word = ~SPACE[data]
        heads = np.zeros(len(data) + 1, bool)
        heads[self.offsets] = True  # a word ends where its document does
        begins = word.copy()
        begins[1:] &= ~word[:-1] | heads[1:-1]
        stops = word.copy()
        stops[:-1] &= ~word[1:] | heads[1:-1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def cut(self, places: np.ndarray) -> None:
        """Cuts words at these bytes, which lie inside of words or at their borders."""
        for name in ("starts", "ends"):
            edge = np.zeros(len(self.data) + 1, bool)
            edge[getattr(self, name)] = edge[places] = True
            setattr(self, name, np.flatnonzero(edge))
        self.first = np.searchsorted(self.starts, self.offsets)

    def different(self) -> tuple[pa.Array, np.ndarray]:
        """The different words, and for each word its place among them."""
        letters = self.data[~SPACE[self.data]]
        edges = np.r_[0, np.cumsum(self.ends - self.starts)]
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(self), [None, pa.py_buffer(edges), pa.py_buffer(letters)]).dictionary_encode()
        return words.dictionary, words.indices.to_numpy()

    def joined(self, kept: np.ndarray) -> pa.Array:
        """Each text's words for which `kept` is true, joined by single blanks."""
        word = np.flatnonzero(kept)
        sizes = self.ends[word] - self.starts[word] + 1
        data = np.r_[self.data, np.uint8(32)][ranges(self.starts[word], sizes)]
        data[np.cumsum(sizes) - 1] = 32
        ends = np.r_[0, np.cumsum(sizes)][np.searchsorted(word, self.first)].tolist()
        whole = data.tobytes()
        return pa.array([whole[a:max(a, b - 1)] for a, b in zip(ends, ends[1:])], pa.binary()).cast(pa.string())

    def hashes(self) -> np.ndarray:
        found = [np.empty(0, np.uint64)]
        for i in range(0, len(self), BLOCK):
            starts, ends = self.starts[i:i + BLOCK], self.ends[i:i + BLOCK]
            found.append(LETTERS.runs(BYTES[self.data[starts[0]:ends[-1]]], starts - starts[0], ends - starts[0]))
        return np.concatenate(found)
