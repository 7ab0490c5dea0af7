"""Events received per application, event type and day, against what is usual for the pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.clean import utc_date

PAIR = ["id_app", "event_type"]


def slice_volume_watch(clean_rows: DataFrame, days_before: int = 7) -> DataFrame:
    """Distinct events per pair and upload day, with the median of up to `days_before` days before.

    The days are the UTC dates on which any pair uploaded something. A pair has a row for each of
    them from its own first one on, so one that goes quiet stays visible with 0 events. Rows
    without an application, event type, uuid or upload time are left out. `expected` is NULL on a pair's
    first day, and `ratio` also where 0 events were expected.

    Events are counted before anything else, so the window holds a row per pair and day. The list of
    days is one value: it grows with the calendar, not with the events.
    """
    rows = clean_rows.where(F.col("id_app").isNotNull() & F.col("event_type").isNotNull()
                            & F.col("uuid").isNotNull() & F.col("ts_server_uploaded").isNotNull())
    received = rows.groupBy(*PAIR, utc_date(F.col("ts_server_uploaded")).alias("upload_date")).agg(
        F.count_distinct("uuid").alias("events"))
    calendar = received.agg(F.collect_set("upload_date")).scalar()
    first = received.groupBy(*PAIR).agg(F.min("upload_date").alias("first"))
    quiet = first.select(*PAIR, "first", F.explode(calendar).alias("upload_date")).where(
        F.col("upload_date") >= F.col("first")).select(*PAIR, "upload_date", F.lit(0).cast("bigint").alias("events"))
    daily = received.unionByName(quiet).groupBy(*PAIR, "upload_date").agg(F.sum("events").alias("events"))

    before = Window.partitionBy(*PAIR).orderBy("upload_date").rowsBetween(-days_before, -1)
    usual = F.array_sort(F.collect_list("events").over(before))
    with_usual = daily.select(*PAIR, "upload_date", "events", usual.alias("usual"))
    # The two middle values are the same one where their number is odd; without any, both are NULL.
    count = F.size("usual")
    low, high = F.floor((count - 1) / 2).cast("int"), F.floor(count / 2).cast("int")
    expected = F.when(count > 0, (F.get("usual", low) + F.get("usual", high)) / 2)
    return with_usual.select(*PAIR, "upload_date", "events", expected.alias("expected")).withColumn(
        "ratio", F.when(F.col("expected") != 0, F.col("events") / F.col("expected")))
