"""Passages that repeat themselves over and over, found by a dictionary of basic factors.

The dictionary names the run of 1, 2, 4, 8, ... words that starts at each place of a text, so
that equal runs have equal names; names of one length are pairs of names of half of it. Inside
a passage of period q a run of at least q words occurs again exactly q words later. Its
occurrences follow each other in arithmetic progressions, whose difference is the period, and
the first and last of neighbouring progressions tell how far the passage extends.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tideline.llm.arrow import map_texts
from tideline.llm.rolling import Words, changes

#: Words that a passage has at least, and how often its period fits into it.
LEAST = 6
TIMES = 4


def periodic_runs(words: Words, least: int = LEAST, times: int = TIMES) -> np.ndarray:
    """(text, start, length, period) of every maximal periodic run, by text, start and period.

    A period is looked for among runs of the smallest power of two that is no shorter, so each
    passage comes up once and with its smallest period. Places whose run occurs only once in
    its text are left out of all longer lengths.
    """
    if times < 3:
        raise ValueError("a run must hold its period three times")
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    longest = int(np.diff(words.first).max(initial=0))
    place = np.arange(len(words))
    name = text * (len(words) + 1) + words.different()[1]
    size, found = 1, [np.empty((3, 0), np.int64)]
    while len(place) and (size // 2 + 1) * times <= longest:
        order = np.argsort(name, kind="stable")
        new = changes(name[order])
        after = np.zeros(len(place), np.int64)  # how far off the run occurs again
        again = np.flatnonzero(~new)
        after[order[again - 1]] = place[order[again]] - place[order[again - 1]]

        near = np.flatnonzero((after > size // 2) & (after <= size))
        first = np.flatnonzero(changes(after[near]) | (np.diff(place[near], prepend=-2) != 1))
        if len(near):
            period = after[near[first]]
            start, last = place[near[first]], place[near[np.r_[first[1:], len(near)] - 1]]
            length = last - start + size + period
            good = length >= np.maximum(least, times * period)
            found.append(np.stack([start, length, period])[:, good])

        once = new & np.r_[new[1:], True]
        name[order] = np.cumsum(new)
        name[order[once]] = 0
        names = np.zeros(len(words) + size, np.int64)
        names[place] = name
        second = names[place + size]
        both = (name > 0) & (second > 0)
        place, name = place[both], name[both] * (len(words) + 1) + second[both]
        size *= 2
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    return np.stack([text[start], start - words.first[text[start]], length, period])


def without_repetitions(df: DataFrame, text: Column, keys: Sequence[Column]) -> DataFrame:
    """(keys, runs, collapsed) for each row.

    `runs` lists every stretch of a text that repeats its first `period` words at least four
    times, as (start, length, period) in words, `start` counted from 0. `collapsed` holds the text's
    words, joined by single blanks, where each such stretch is cut down to those first words. A
    null text counts as empty. Rows that repeat are rows of their own, and keys with the name of a
    new column give way to it.
    """
    def searched(texts: pa.Array) -> list[pa.Array]:
        words = Words(texts)
        row, start, length, period = periodic_runs(words)
        gone = np.zeros(len(words) + 1, np.int64)
        np.add.at(gone, words.first[row] + start + period, 1)
        np.add.at(gone, words.first[row] + start + length, -1)
        runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start, length, period)],
                                          names=["start", "length", "period"])
        ends = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), runs), words.joined(np.cumsum(gone)[:-1] == 0)]

    return map_texts(df, text, keys, "runs array<struct<start: long, length: long, period: long>>, collapsed string",
                     searched)
