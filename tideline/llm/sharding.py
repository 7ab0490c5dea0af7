"""Reproducible shuffle of a table into shards of equal row counts.

Every row has a global row number; a Feistel permutation of those numbers is the shuffled
order. Shard and slot follow from a row's shuffled position by arithmetic, and the
permutation can be inverted, so neither needs a lookup table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.numbering import deal, place, slice_starts

ROUNDS = 6
#: A walk leaves the numbers above the row count after one or two steps. With n rows at most
#: 2 * sqrt(n) + 1 numbers lie above: no walk can be longer than this for n up to 961, and
#: for more rows one this long has a chance below 1e-70.
LONGEST_WALK = 64


def permuted(number: Column, count: Column, seed: int = 0) -> Column:
    """The place of row `number` (0 to count - 1) in a pseudo-random permutation of them.

    Numbers are split into two digits of base ceil(sqrt(count)). Each Feistel round adds a
    keyed hash of one digit to the other, which can be undone, so the rounds permute all
    two-digit numbers; those at or above `count` are permuted again until they fall below.
    """
    base = F.greatest(F.ceil(F.sqrt(count.cast("double"))).cast("long"), F.lit(1))

    def step(x: Column) -> Column:
        start = F.struct(F.floor(x / base).cast("long").alias("high"), (x % base).alias("low"))
        # A one-element transform evaluates each round once instead of once for each use.
        pairs = F.array(start)
        for r in range(ROUNDS):
            pairs = F.transform(pairs, lambda p, r=r: F.struct(
                p["low"].alias("high"),
                F.pmod(p["high"] + F.pmod(F.xxhash64(p["low"], F.lit(seed), F.lit(r)), base), base).alias("low")))
        return pairs[0]["high"] * base + pairs[0]["low"]

    walk = F.sequence(F.lit(1), F.lit(LONGEST_WALK))
    return F.aggregate(walk, step(number), lambda x, _: F.when(x < count, x).otherwise(step(x)))


def shard_rows(df: DataFrame, shards: int, order: Sequence[Column], seed: int = 0) -> DataFrame:
    """`df` with `shard` (0 to shards - 1) and `slot` (gapless from 0 inside each shard).

    Shard sizes differ by one row at most. `order` names the columns that identify a row:
    the result depends on them and on `seed` only, not on partitioning. Rows equal in all of
    them, nulls included, share out their places in any order. Columns of `df` called shard
    or slot are replaced. An empty table gives an empty result.
    """
    dealt = deal(df, order, F.lit(1))
    placed = place(dealt, slice_starts(dealt))
    shuffled = placed.select("row", permuted(F.col("before"), F.col("part_total"), seed).alias("at"))
    kept = [F.col(f"row.`{c}`") for c in df.columns if c not in ("shard", "slot")]
    return shuffled.select(*kept, (F.col("at") % shards).cast("int").alias("shard"),
                           F.floor(F.col("at") / shards).cast("long").alias("slot"))
