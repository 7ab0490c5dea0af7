"""Positions and running totals over whole groups, however large a group is.

A window over one group would put all its rows into one task. Here the rows of a group are
dealt into slices by a hash of their order columns; each slice is summed on its own, the
slice totals (at most `slices` rows a group) are summed up in slice order, and every row
gets its slice's start plus its place inside the slice. The hash depends only on the row,
so repeated computation gives the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deal(df: DataFrame, order: Sequence[Column], value: Column, by: Column | None = None,
         slices: int = 512) -> DataFrame:
    """`df` as rows (row, part, slice, spot, value), ready for `slice_starts` and `place`.

    `row` holds all of `df`'s columns, whose names can therefore never clash. Rows that are
    equal in every order column are interchangeable.
    """
    dealt = df.select(F.struct("*").alias("row"),
                      (F.lit(0) if by is None else by).alias("part"),
                      F.xxhash64(*order).alias("spot"), value.cast("long").alias("value"))
    return dealt.withColumn("slice", F.pmod("spot", F.lit(slices)).cast("int"))


def slice_starts(dealt: DataFrame) -> DataFrame:
    """Per part and slice: the total of `value` in earlier slices and in the whole part."""
    sums = dealt.groupBy("part", "slice").agg(F.sum("value").alias("own"))
    whole = Window.partitionBy("part")
    upto = whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    return sums.select("part", "slice", (F.sum("own").over(upto) - F.col("own")).alias("start"),
                       F.sum("own").over(whole).alias("part_total"))


def place(dealt: DataFrame, starts: DataFrame) -> DataFrame:
    """Adds `before`, the total of `value` over the rows of the part ahead of each row."""
    inside = (Window.partitionBy("part", "slice").orderBy("spot")
              .rowsBetween(Window.unboundedPreceding, 0))
    rows = dealt.withColumn("before", F.sum("value").over(inside) - F.col("value")).alias("r")
    s = starts.alias("s")
    # A plain comparison keeps the rows partitioned as they are.
    part = F.col("r.part").eqNullSafe(F.col("s.part")) if dealt.schema["part"].nullable else F.col("r.part") == F.col("s.part")
    same = part & (F.col("r.slice") == F.col("s.slice"))
    extra = [F.col(f"s.`{c}`") for c in starts.columns if c not in ("part", "slice", "start")]
    return rows.join(s, same).select("r.row", "r.part", "r.value",
                                     (F.col("r.before") + F.col("s.start")).alias("before"), *extra)
