"""Fingerprints of documents by consistent weighted sampling.

A text is a set of terms, each weighted by how often it occurs. Every sample draws one term
with a chance that follows the weights, using gamma-distributed numbers that depend on the
term and the sample only. Two texts draw the same with a chance equal to their generalised
Jaccard similarity: the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.llm.arrow import map_batches, pieces
from tideline.llm.rolling import Words, mixed

SAMPLES = 64
EMPTY = 0xFFFF
#: Terms whose random numbers are held at a time, and rows of terms that race at a time.
TERMS = 4096
ROWS = 2048


def uniform(bits: np.ndarray, shift: int, size: int) -> np.ndarray:
    """Numbers between 0 and 1, both left out, from `size` bits (23 at most) of 64-bit numbers."""
    part = (bits >> np.uint64(shift) & np.uint64((1 << size) - 1)).astype(np.float32)
    return (part + np.float32(0.5)) * np.float32(2.0 ** -size)


def draws(terms: np.ndarray, samples: int = SAMPLES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gamma, log-gamma and uniform numbers of each (term, sample), from the term's 64-bit hash alone."""
    one = mixed(terms[:, None] + mixed(np.arange(1, samples + 1, dtype=np.uint64)))
    two = mixed(one + np.uint64(0x9E3779B97F4A7C15))
    # The sum of two exponential numbers is gamma-distributed with shape 2.
    return (-np.log(uniform(one, 0, 21) * uniform(one, 21, 21)),
            np.log(-np.log(uniform(two, 0, 23) * uniform(two, 32, 23))), uniform(one, 42, 21))


def sketch(texts: pa.Array, samples: int = SAMPLES) -> np.ndarray:
    """A row of `samples` 16-bit numbers for each text; those without words have EMPTY only.

    The smallest value of a sample's race names the term that won it and its quantised
    weight, so equal values mean equal draws.
    """
    words = Words(texts)
    doc = np.repeat(np.arange(len(texts)), np.diff(words.first))
    terms, at = np.unique(words.hashes(), return_inverse=True)
    # Ordered by block of terms, then text, then term.
    found, count = np.unique((at // TERMS * len(texts) + doc) * TERMS + at % TERMS, return_counts=True)
    weight = np.log(count).astype(np.float32)[:, None]
    blocks = np.searchsorted(found, np.arange(0, len(terms) + TERMS, TERMS) * len(texts))
    doc, term = found // TERMS % max(len(texts), 1), found % TERMS
    best = np.full((len(texts), samples), np.inf, np.float32)
    for block, (start, end) in enumerate(zip(blocks, blocks[1:])):
        rate, race, shift = draws(terms[block * TERMS:(block + 1) * TERMS], samples)
        for i in range(start, end, ROWS):
            rows = slice(i, min(i + ROWS, end))
            t, d = term[rows], doc[rows]
            r, b = rate[t], shift[t]
            value = race[t] - r * (np.floor(weight[rows] / r + b) - b) - r
            first = np.flatnonzero(np.r_[True, d[1:] != d[:-1]])
            best[d[first]] = np.minimum(best[d[first]], np.minimum.reduceat(value, first, axis=0))
    drawn = (best.view(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.uint16)
    return np.where(np.isinf(best), np.uint16(EMPTY), np.where(drawn == EMPTY, np.uint16(0), drawn))


def fingerprints(columns: list[pa.Array], samples: int = SAMPLES) -> list[pa.Array]:
    """Fingerprints of columns of texts as hexadecimal text. Equal texts, in any column, are worked on once."""
    every = pa.concat_arrays([c.cast(pa.large_string()).fill_null("") for c in columns]).dictionary_encode()
    # Texts are numbered as they first occur, so what a column adds to those before it lies in one stretch.
    places = np.split(every.indices.to_numpy(), np.cumsum([len(c) for c in columns])[:-1])
    ends = np.maximum.accumulate([p.max(initial=-1) + 1 for p in places]).tolist()
    found = [sketch(every.dictionary[a:b], samples).astype(">u2") for a, b in zip([0, *ends], ends)]
    digits = pa.array([x.tobytes().hex() for part in found for x in part], pa.string())
    return [digits.take(pa.array(p)) for p in places]


def with_fingerprints(df: DataFrame, columns: dict[str, str], samples: int = SAMPLES) -> DataFrame:
    """`df` with a fingerprint for each text column: `columns` maps a text to its new name.

    A fingerprint is text: four hexadecimal digits a sample. Null counts as empty text. All
    other columns, the texts included, come back as they were, but for any that has the name
    of a new one.
    """
    kept = [c for c in df.columns if c not in columns.values()]
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    names = [f"f{i}" for i in range(len(columns))]
    schema = T.StructType([rows.schema["row"], *(T.StructField(n, T.StringType()) for n in names)])

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            fields = whole.column("row").flatten()
            first = fields[kept.index(next(iter(columns)))]
            for batch in pieces([pa.RecordBatch.from_arrays([whole.column("row"), first], names=["row", "text"])], "text"):
                parts = dict(zip(kept, batch.column("row").flatten()))
                texts = fingerprints([parts[c] for c in columns], samples)
                yield pa.RecordBatch.from_arrays([batch.column("row"), *texts], names=schema.names)

    return map_batches(rows, sketched, schema).select(
        *[F.col(f"row.`{c}`") for c in kept], *[F.col(n).alias(c) for n, c in zip(names, columns.values())])


def likeness(a: str, b: str, samples: int = SAMPLES):
    """Share of equal samples of two fingerprint columns, an estimate of their similarity."""
    same = [(F.substring(a, 4 * i + 1, 4) == F.substring(b, 4 * i + 1, 4)).cast("int") for i in range(samples)]
    return sum(same[1:], same[0]) / F.lit(float(samples))
