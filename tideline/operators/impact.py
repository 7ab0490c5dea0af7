"""What a failed flow leaves stale: every dataset downstream of it, and when it was mended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.clean import utc_date
from tideline.operators.graph import distances
from tideline.operators.runlog import detail, events_of_type
from tideline.workspace import workspace_root


def dataset_reads(log: DataFrame) -> DataFrame:
    """(update_id, source, target): which dataset reads which in each update."""
    inputs = F.from_json(detail("flow_definition.input_datasets"), "array<string>")
    return events_of_type(log, "flow_definition").select(
        F.col("origin.update_id").alias("update_id"), F.explode(inputs).alias("source"),
        detail("flow_definition.output_dataset").alias("target")).dropna().distinct()


def failed_datasets(log: DataFrame) -> DataFrame:
    """The first failure of each dataset in each update."""
    failed = events_of_type(log, "flow_progress").where(detail("flow_progress.status") == "FAILED")
    origin = F.struct("timestamp", "origin.pipeline_id", "origin.pipeline_name")
    return (failed.groupBy(F.col("origin.update_id").alias("update_id"), F.col("origin.dataset_name").alias("dataset"))
            .agg(F.min(origin).alias("first")).dropna(subset=["update_id", "dataset"])
            .select("update_id", "dataset", "first.pipeline_id", "first.pipeline_name",
                    F.col("first.timestamp").alias("failed_at")))


def with_recovery(failures: DataFrame, log: DataFrame) -> DataFrame:
    """`failures` with `recovered_at`, the pipeline's next completed write of the dataset.

    A write of the same day is found among the day's rows, a later one among the first writes
    of each day, so no task orders the whole history of a dataset.
    """
    writes = events_of_type(log, "flow_progress").where(detail("flow_progress.status") == "COMPLETED").select(
        F.col("origin.pipeline_id").alias("pipeline_id"), F.col("origin.dataset_name").alias("dataset"),
        F.col("timestamp").alias("at"), F.col("timestamp").alias("written_at"))
    rows = failures.withColumn("at", F.col("failed_at")).unionByName(writes, allowMissingColumns=True)
    rows = rows.withColumn("day", utc_date(F.col("at")))
    where = ["pipeline_id", "dataset"]
    # Newest first: the smallest time so far is that of the next write. At equal times failures come
    # first, as a write counts only if it is later.
    in_day = (Window.partitionBy(*where, "day").orderBy(F.desc("at"), F.isnotnull("written_at"))
              .rowsBetween(Window.unboundedPreceding, 0))
    later = Window.partitionBy(*where).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*where, "day").agg(F.min("written_at").alias("first_write"))
    days = days.select(*where, "day", F.min("first_write").over(later).alias("on_later_day")).alias("d")
    found = rows.withColumn("same_day", F.min("written_at").over(in_day)).where(F.col("failed_at").isNotNull()).alias("f")
    same = [F.col(f"f.{c}").eqNullSafe(F.col(f"d.{c}")) for c in (*where, "day")]
    return found.join(days, same).select(
        *[F.col(f"f.{c}") for c in failures.columns], F.coalesce("same_day", "on_later_day").alias("recovered_at"))


def failure_impact(log: DataFrame) -> DataFrame:
    """One row for each dataset that a failed one reaches in its update, itself included."""
    workspace_root(log.sparkSession)  # names a checkpoint folder where the session has none
    failures = with_recovery(failed_datasets(log), log).checkpoint()
    reached = distances(failures.select("update_id", F.col("dataset").alias("start")), dataset_reads(log), "update_id")
    reached = reached.select(F.col("update_id").alias("update"), "start", "node", "distance")
    same = (F.col("update_id") == F.col("update")) & (F.col("dataset") == F.col("start"))
    return failures.join(reached, same).select(
        "pipeline_name", "update_id", F.col("dataset").alias("failed_dataset"), F.col("node").alias("affected_dataset"),
        "distance", "failed_at", "recovered_at")
