"""Removing passages that occur more than once in a corpus, whole documents apart or within one.

Every run of `window` words that starts anywhere else too is removed. Looking at all runs
would move several times the corpus, so shared passages are found by anchors first: shorter
runs that start at cover positions only. The cover is a difference cover: for any two places
in two documents, there is a shift below the period that takes both to cover positions. Two
equal windows therefore hold an equal anchor at the same distance from their starts. Around
the few anchors that occur twice, the full windows are then compared.

Texts are dealt into cells of a few megabytes. A cell sends each distinct run once, as a bare
hash, to one of several lanes, and gets back one bit for each: whether another cell has it
too. Runs that repeat inside the cell need no answer, so a passage in a third of all
documents loads no lane. The order of the bits follows from the hashes alone, so a cell that
is computed again after a lost executor reads them in the same way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.llm.arrow import ship_package
from tideline.llm.rolling import PASSAGES, Words

WINDOW = 35
PERIOD = 21
#: Every number from 1 to 20 is a difference of two of these modulo 21.
COVER = (0, 1, 4, 14, 16)
#: Bytes of text in a cell, about, and cells for each lane.
CELL_BYTES = 2_000_000
CELLS_A_LANE = 4
ASKED = "lane int, cell int, runs binary"
ANSWERS = "cell int, lane int, bits binary"


class Runs:
    """Runs of `length` words from `starts`: each distinct one, and the lane that compares it.

    Lanes follow from a second hash, so runs are only taken for equal if both agree.
    """

    def __init__(self, hashes: np.ndarray, starts: np.ndarray, length: int, lanes: int):
        self.starts = starts
        run = PASSAGES[0].runs(hashes, starts, starts + length)
        run, first, self.which, self.times = np.unique(
            run, return_index=True, return_inverse=True, return_counts=True)
        at = starts[first]
        lane = (PASSAGES[1].runs(hashes, at, at + length) % np.uint64(lanes)).astype(np.int32)
        self.order = np.argsort(lane, kind="stable")
        self.run = run[self.order]
        self.lanes, begins = np.unique(lane[self.order], return_index=True)
        self.bounds = np.r_[begins, len(run)]

    def asked(self, cell: int) -> pa.Table:
        runs = [self.run[a:b].tobytes() for a, b in zip(self.bounds, self.bounds[1:])]
        return pa.table({"lane": pa.array(self.lanes, pa.int32()), "cell": pa.array([cell] * len(runs), pa.int32()),
                         "runs": pa.array(runs, pa.binary())})

    def shared(self, answers: pa.Table) -> np.ndarray:
        """The starts whose run occurs again, in this cell or, by the answers, in others."""
        again = self.times > 1
        for lane, bits in zip(answers["lane"].to_numpy(), answers["bits"].to_pylist()):
            i = np.searchsorted(self.lanes, lane)
            mine = self.order[self.bounds[i]:self.bounds[i + 1]]
            again[mine] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=len(mine)).astype(bool)
        return self.starts[again[self.which]]


def compared(asked: pa.Table) -> pa.Table:
    """For each cell of a lane one bit for each of its runs: set if another cell has it."""
    runs = [np.frombuffer(r, np.uint64) for r in asked["runs"].to_pylist()]
    _, which, times = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    again = np.split(times[which] > 1, np.cumsum([len(r) for r in runs])[:-1])
    answers = pa.table({"cell": asked["cell"], "lane": asked["lane"],
                        "bits": pa.array([np.packbits(a).tobytes() for a in again], pa.binary())})
    return answers.filter(pa.array([bool(a.any()) for a in again]))


class Cell:
    """The texts of a cell and the runs to be compared with those of others."""

    def __init__(self, texts: pa.ChunkedArray, window: int, lanes: int):
        self.words, self.window, self.lanes = Words(texts.combine_chunks()), window, lanes
        first = self.words.first
        counts = np.diff(first)
        self.begin = np.repeat(first[:-1], counts)  # of each word's document
        self.end = np.repeat(first[1:], counts)
        self.hashes = self.words.hashes()

    def anchors(self) -> Runs:
        cover = np.zeros(PERIOD, bool)
        cover[list(COVER)] = True
        span, i = self.window - PERIOD + 1, np.arange(len(self.words))
        fits = (i + span <= self.end) & (self.end - self.begin >= self.window)
        return Runs(self.hashes, np.flatnonzero(cover[(i - self.begin) % PERIOD] & fits), span, self.lanes)

    def windows(self, anchors: np.ndarray) -> Runs:
        """Windows that hold one of the anchors: they start up to PERIOD - 1 words before it."""
        near = covered(anchors - PERIOD + 1, PERIOD, self.begin[anchors], len(self.words))
        fits = np.arange(len(self.words)) + self.window <= self.end
        return Runs(self.hashes, np.flatnonzero(near & fits), self.window, self.lanes)


def remove_repeats(df: DataFrame, text: str, keys: list[Column], window: int = WINDOW,
                   cell_bytes: int = CELL_BYTES) -> DataFrame:
    """`df` without the words of repeated windows, and with n_words and n_removed.

    A text keeps its layout around the cuts; one with nothing to remove stays as it is. A
    null text has no words and stays null. Windows are judged on the input, not on what is
    left, and all their occurrences go. `keys` and the text deal rows into cells; rows equal
    in both are copies, so they lose all windows. Columns of `df` that have the names of new
    ones are replaced. An empty table gives an empty result.
    """
    if window < PERIOD:
        raise ValueError(f"a window needs {PERIOD} words at least")
    content = F.col(f"`{text}`")
    others = [F.col(f"`{c}`") for c in df.columns if c != text]
    cells = (df.agg(F.sum(F.octet_length(content))).first()[0] or 0) // cell_bytes + 1
    lanes = cells // CELLS_A_LANE + 1
    texts = df.select(F.pmod(F.xxhash64(*keys, content), F.lit(cells)).cast("int").alias("cell"),
                      content.alias("text"), F.struct(*others, F.lit(0).alias("never empty")).alias("row"))

    def ask_anchors(rows: pa.Table) -> pa.Table:
        return Cell(rows["text"], window, lanes).anchors().asked(rows["cell"][0].as_py())

    def ask_windows(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        cell = Cell(rows["text"], window, lanes)
        return cell.windows(cell.anchors().shared(anchors)).asked(rows["cell"][0].as_py())

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        cell = Cell(rows["text"], window, lanes)
        of_anchors = answers["of_anchors"].to_numpy().astype(bool)
        anchors = cell.anchors().shared(answers.filter(pa.array(of_anchors)))
        starts = cell.windows(anchors).shared(answers.filter(pa.array(~of_anchors)))
        words, left = cell.words, rows["text"].to_pylist()
        gone = covered(starts, window, starts, len(words))
        removed = np.diff(np.r_[0, np.cumsum(gone)][words.first])
        for d in np.flatnonzero(removed):
            left[d] = without(words, d, words.first[d], words.first[d + 1], gone)
        return pa.table({"row": rows["row"], "left": pa.array(left, pa.string()),
                         "n_words": np.diff(words.first).astype(np.int64), "n_removed": removed.astype(np.int64)})

    ship_package(df.sparkSession)
    by_cell = texts.groupBy("cell")
    anchors = by_cell.applyInArrow(ask_anchors, ASKED).groupBy("lane").applyInArrow(compared, ANSWERS)
    windows = (by_cell.cogroup(anchors.groupBy("cell")).applyInArrow(ask_windows, ASKED)
               .groupBy("lane").applyInArrow(compared, ANSWERS))
    answers = anchors.withColumn("of_anchors", F.lit(True)).union(windows.withColumn("of_anchors", F.lit(False)))
    schema = T.StructType([texts.schema["row"], T.StructField("left", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    result = by_cell.cogroup(answers.groupBy("cell")).applyInArrow(cut, schema)
    kept = [(F.col("left") if c == text else F.col(f"row.`{c}`")).alias(c)
            for c in df.columns if c not in ("n_words", "n_removed")]
    return result.select(*kept, "n_words", "n_removed")


def covered(starts: np.ndarray, length: int, least: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` places lie in a run of `length` from a start; runs begin at `least` or later."""
    change = np.bincount(np.maximum(starts, least), minlength=size + 1).astype(np.int64)
    change[:] -= np.bincount(np.minimum(starts + length, size), minlength=size + 1)
    return np.cumsum(change)[:size] > 0


def without(words: Words, doc: int, first: int, last: int, gone: np.ndarray) -> str:
    """A document's text without the words marked as gone and the white space after them."""
    keep = np.flatnonzero(~gone[first:last]) + first
    if not len(keep):
        return ""
    heads = keep[np.r_[True, np.diff(keep) > 1]]
    tails = keep[np.r_[np.diff(keep) > 1, True]]
    begin = words.starts[heads]
    if heads[0] == first:
        begin[0] = words.offsets[doc]
    after = np.where(tails + 1 < last, words.starts[np.minimum(tails + 1, len(words) - 1)], words.offsets[doc + 1])
    return b"".join(words.data[a:b].tobytes() for a, b in zip(begin, after)).decode()
