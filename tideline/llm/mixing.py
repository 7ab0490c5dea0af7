"""Mixing sources to target weights along a training run.

Each source has a share of the run's words and a schedule that says how its demand is
spread over the run. Integrating the schedule gives the words wanted from the source up to
any time; inverting that gives the time at which a document's first word is due. Sorting
documents by that time yields the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.numbering import deal, place, slice_starts

WORD = r"[^\x20\x09-\x0D]+"
#: Weights that sources take in turn, by name, and how demand is spread over the phases of
#: the run for each: the first keep an even pace, the second come early, the third late.
WEIGHTS = (3.0, 1.0, 2.0)
SCHEDULES = ((1.0, 1.0, 1.0, 1.0), (1.6, 1.2, 0.8, 0.4), (0.4, 0.8, 1.2, 1.6))


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words wanted from each source: (part, part_total) gains `turn` and `target`.

    The run takes `share` times all words, dealt by weight. No source gives more than `most`
    times its size; what that leaves over goes to the others by weight. With sources in the
    order in which they reach their limit, a source is at its limit if the words then left,
    dealt over it and all later ones, would pass it.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("part").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    filling = everything.orderBy("full_at", "turn")
    ahead = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(0, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("turn") + 1)
    named = (sizes.withColumn("turn", (F.row_number().over(by_name) - 1) % len(weights))
             .withColumn("weight", weight).withColumn("limit", F.col("part_total") * F.lit(float(most)))
             .withColumn("full_at", F.col("limit") / F.col("weight"))
             .withColumn("wanted", F.sum("part_total").over(everything) * F.lit(float(share))))
    left = F.col("wanted") - F.coalesce(F.sum("limit").over(ahead), F.lit(0.0))
    full = named.withColumn("full", F.col("full_at") <= left / F.sum("weight").over(rest))
    level = ((F.col("wanted") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything))
             / F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything))
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.least("limit", F.col("weight") * level))
    return full.select("part", "turn", target.alias("target"))


def due(fraction: Column, turn: Column, schedules: Sequence[Sequence[float]]) -> Column:
    """Time (0 to 1) at which a source has given `fraction` of its words.

    Demand is constant inside a phase, so the words given are a broken line over time: the
    phase is the one whose end lies above `fraction`, and inside it time runs evenly.
    """
    result = F.lit(1.0)
    for i, schedule in enumerate(schedules):
        whole, start, inverse = float(sum(schedule)), 0.0, F.lit(1.0)
        pieces = []
        for phase, rate in enumerate(schedule):
            if rate > 0:
                pieces.append((start, rate / whole, phase / len(schedule)))
                start += rate / whole
        for begin, part, time in reversed(pieces):
            inside = F.lit(time) + (fraction - F.lit(begin)) / F.lit(part * len(schedule))
            inverse = F.when(fraction < F.lit(begin + part), inside).otherwise(inverse)
        result = F.when(turn == i, inverse).otherwise(result)
    return result


def mix(df: DataFrame, source: Column, size: Column, order: Sequence[Column],
        weights: Sequence[float] = WEIGHTS, schedules: Sequence[Sequence[float]] = SCHEDULES,
        share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Plan of the mix: `df` with source_size, target, taken and passes.

    A source's documents follow each other in a fixed random order, again and again, until
    its target is reached; the last one is cut there. `taken` counts the words this takes
    from a document; `passes` lists each reading of it as (position, words), position being
    the time it is due times the words of the whole run. Null is a source of its own. A
    document without words is read once, if its turn comes. Columns of `df` with the names
    of new ones are replaced; repeated rows count as documents of their own.
    """
    dealt = deal(df, order, F.coalesce(size, F.lit(0)), source)
    starts = slice_starts(dealt)
    totals = starts.groupBy("part").agg(F.max("part_total").alias("part_total"))
    run = Window.partitionBy(F.lit(0))
    targets = (source_targets(totals, weights, share, most)
               .withColumn("run_words", F.sum("target").over(run)).withColumnRenamed("part", "name"))
    starts = starts.join(targets, F.col("part").eqNullSafe(F.col("name"))).drop("name")
    placed = place(dealt, starts).withColumn("goal", F.round("target").cast("long"))
    passes = []
    for again in range(-int(-most // 1)):
        first = F.col("before") + F.col("part_total") * again
        words = F.greatest(F.lit(0).cast("long"), F.least(F.col("value"), F.col("goal") - first))
        fraction = F.when(F.col("target") > 0, first / F.col("target")).otherwise(0.0)
        position = due(fraction, F.col("turn"), schedules) * F.col("run_words")
        empty = (F.col("value") == 0) & F.lit(again == 0) & (first <= F.col("goal"))
        passes.append(F.when((words > 0) | empty, F.struct(position.alias("position"), words.alias("words"))))
    added = {"source_size": F.col("part_total"), "target": F.col("target"),
             "taken": F.aggregate("passes", F.lit(0).cast("long"), lambda n, p: n + p["words"]),
             "passes": F.col("passes")}
    kept = [F.col(f"row.`{c}`") for c in df.columns if c not in added]
    return (placed.withColumn("passes", F.filter(F.array(*passes), lambda p: p.isNotNull()))
            .select(*kept, *(c.alias(name) for name, c in added.items())))


def training_order(planned: DataFrame, text: str, columns: Sequence[str]) -> DataFrame:
    """`columns` of a plan from `mix`, one row for each reading, in order of position.

    Partitions hold consecutive ranges of positions. A document that is cut at the end of
    its source's target keeps its first words, joined by single spaces.
    """
    readings = planned.withColumn("passes", F.explode("passes"))
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"))
    cut = F.when(F.col("passes.words") < word_count(F.col(text)),
                 F.array_join(F.slice(words, 1, F.col("passes.words").cast("int")), " ")).otherwise(F.col(text))
    rows = readings.select(F.col("passes.position").alias("position"), F.struct(
        *[(cut if c == text else F.col(f"`{c}`")).alias(c) for c in columns]).alias("row"))
    return rows.repartitionByRange("position").sortWithinPartitions("position").select("row.*")
