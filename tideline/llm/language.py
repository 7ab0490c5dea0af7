"""Language identification by rank-order profiles.

A language's profile lists the letter sequences of one to three letters that its texts use
most, most frequent first. A document is ranked the same way, and goes to the language whose
profile has its sequences least out of place.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.arrow import map_batches, pieces

PROFILE = 400
UNKNOWN = "und"
#: Letter sequences are hashed to this many numbers.
GRAMS = 1 << 18
#: Languages whose counts a task holds at a time.
HELD = 32


@cache
def letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((unicodedata.category(chr(i))[0] == "L" for i in range(0x110000)), bool, 0x110000)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, gram) of every sequence of one to three letters; a word's ends count as letters."""
    lower = [(t or "").lower() for t in texts.to_pylist()]
    sizes = np.array([len(t) for t in lower]) + 2
    codes = np.frombuffer("".join(f" {t} " for t in lower).encode("utf-32-le", "surrogatepass"), np.uint32)
    known = letters()[codes]
    codes = np.where(known, codes, 0).astype(np.uint64)
    row = np.repeat(np.arange(len(lower)), sizes)
    found_rows, found = [], []
    for n, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xD1342543DE82EF95), (3, 0xAF251AF3B0F025B5)):
        size = max(0, len(codes) - n + 1)
        mix, inside = np.full(size, factor, np.uint64), np.zeros(size, np.int8)
        for i in range(n):
            mix = (mix ^ codes[i:i + size]) * np.uint64(0xBF58476D1CE4E5B9)
            mix ^= mix >> np.uint64(29)
            inside += known[i:i + size]
        # Blanks stand at the ends of a sequence only, and not alone.
        good = inside > 0 if n < 3 else known[1:1 + size] & (inside > 1)
        good &= row[:size] == row[n - 1:n - 1 + size]
        found.append((mix[good] >> np.uint64(46)).astype(np.int64))
        found_rows.append(row[:size][good])
    return np.concatenate(found_rows), np.concatenate(found)


def profiles(df: DataFrame, text: str, language: str, size: int = PROFILE) -> dict[str, np.ndarray]:
    """The `size` most frequent letter sequences of each language, counted over all rows of `df`.

    Rows with a null language teach nothing. The driver receives `size` numbers a language.
    """
    rows = df.where(F.col(f"`{language}`").isNotNull()).select(
        F.col(f"`{text}`").alias("text"), F.col(f"`{language}`").alias("language"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for name, counts in held.items():
                seen = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen),
                                                  pa.array(counts[seen])], names=["language", "gram", "n"])
            held.clear()

        for batch in pieces(batches, "text"):
            row, gram = grams(batch.column("text"))
            names = batch.column("language").to_pylist()
            for name in sorted(set(names)):
                mine = np.array([n == name for n in names])
                if name not in held:
                    if len(held) == HELD:
                        yield from flush()
                    held[name] = np.zeros(GRAMS, np.int64)
                held[name] += np.bincount(gram[mine[row]], minlength=GRAMS)
        yield from flush()

    counts = (map_batches(rows, counted, "language string, gram long, n long")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    found: dict[str, list] = {}
    for r in top.select("language", "rank", "gram").collect():
        found.setdefault(r["language"], []).append((r["rank"], r["gram"]))
    return {name: np.array([g for _, g in sorted(found[name])]) for name in sorted(found)}


def closest(texts: pa.Array, known: dict[str, np.ndarray]) -> tuple[list[str], np.ndarray]:
    """Language of each text and how well its sequences are in place, from 0 to 1."""
    n, row, gram = len(texts), *grams(texts)
    if not known:
        return [UNKNOWN] * n, np.zeros(n)
    names, size = list(known), max(map(len, known.values()))
    universe = np.unique(np.concatenate(list(known.values())))
    place = np.full((len(names), len(universe)), size)
    for i, profile in enumerate(known.values()):
        place[i, np.searchsorted(universe, profile)] = np.arange(len(profile))
    index = np.full(GRAMS, -1)
    index[universe] = np.arange(len(universe))
    used = index[gram] >= 0
    counts = np.bincount(row[used] * len(universe) + index[gram[used]],
                         minlength=n * len(universe)).reshape(n, -1)
    order = np.argsort(-counts, axis=1, kind="stable")[:, :size]
    seen = np.take_along_axis(counts, order, axis=1) > 0
    total = np.maximum(seen.sum(axis=1), 1) * size
    apart = np.stack([(np.abs(np.minimum(p, size)[order] - np.arange(order.shape[1])) * seen
                       + (p[order] == size) * seen * np.arange(order.shape[1])).sum(axis=1) for p in place])
    best = apart.argmin(axis=0)
    score = np.where(seen.any(axis=1), 1 - np.minimum(apart.min(axis=0) / total, 1), 0)
    has_letters = np.bincount(row, minlength=n) > 0
    return [names[b] if h else UNKNOWN for b, h in zip(best, has_letters)], np.where(has_letters, score, 0)


def identify(df: DataFrame, text: str, keys: list[Column], known: dict[str, np.ndarray]) -> DataFrame:
    """(keys, lang_pred, score) for each row.

    A null text, one without letters, and any text if no profile is known are `und` with
    score 0. Ties go to the language that comes first by name.
    """
    rows = df.select(F.struct(*keys).alias("keys"), F.col(f"`{text}`").alias("text"))
    schema = f"keys {rows.schema['keys'].dataType.simpleString()}, lang_pred string, score double"

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            language, score = closest(batch.column("text"), known)
            yield pa.RecordBatch.from_arrays([batch.column("keys"), pa.array(language, pa.string()), pa.array(score)],
                                             names=["keys", "lang_pred", "score"])

    return map_batches(rows, named, schema).select("keys.*", "lang_pred", "score")
