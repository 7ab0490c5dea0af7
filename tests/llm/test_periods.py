"""Periodic runs against a search of every period, on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tideline.llm import periods


def runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every maximal run, tried period by period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(6, 4 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def texts() -> list[str | None]:
    pick, made = random.Random(2), [None, "", " \n", "one", "a " * 5, "b\t" * 6, "x y " * 6000]
    for _ in range(400):
        words = [pick.choice("abc"[:pick.randrange(1, 4)]) for _ in range(pick.randrange(60))]
        passage = [pick.choice("abcdefgh") for _ in range(pick.randrange(1, 14))]
        at = pick.randrange(len(words) + 1)
        made.append(" ".join(words[:at] + (passage * 9)[:pick.randrange(9 * len(passage))] + words[at:]))
    return made


def test_runs_and_collapsed_texts(spark):
    made = texts()
    rows = [*enumerate(made), (5, made[5]), (None, made[20])]
    df = spark.createDataFrame(rows, "id long, text string").withColumn("runs", F.lit("a clashing name")).repartition(3)
    expected = Counter()
    for i, text in rows:
        words = (text or "").split()
        found = runs(words)
        gone = {w for start, length, period in found for w in range(start + period, start + length)}
        expected[i, tuple(found), " ".join(w for n, w in enumerate(words) if n not in gone)] += 1
    got = periods.without_repetitions(df, F.col("text"), [F.col("id"), F.col("runs")])
    assert got.columns == ["id", "runs", "collapsed"]
    assert Counter((r.id, tuple(map(tuple, r.runs)), r.collapsed) for r in got.collect()) == expected
    assert periods.without_repetitions(df.limit(0), F.col("text"), [F.col("id")]).count() == 0
