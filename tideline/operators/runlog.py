"""Reports over a pipeline run log.

The log has one row per pipeline event: `timestamp`, `event_type`, an `origin` struct
(pipeline, update, flow, dataset) and a JSON `details` payload whose top-level key is the
event type. A JSON path that is absent or unreadable reads as NULL; counters are 64-bit.

"Latest update" of a pipeline is its `create_update` event with the greatest timestamp,
ties broken by the greater update id. It is found with a grouped `max` over a struct, so
it stays one aggregation, and applied with a join, never collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.clean import seconds_between, utc_date, utc_hour

FINAL_UPDATE_STATES = ["COMPLETED", "FAILED", "CANCELED"]

EXPECTATION_SCHEMA = ("array<struct<name: string, dataset: string, "
                      "passed_records: string, failed_records: string>>")


def detail(path: str) -> Column:
    """Text at a JSON path of `details`, e.g. detail("flow_progress.status")."""
    return F.get_json_object(F.col("details"), f"$.{path}")


def detail_long(path: str) -> Column:
    """64-bit integer at a JSON path of `details`; NULL if absent or not a whole number."""
    return detail(path).try_cast("bigint")


def events_of_type(log: DataFrame, event_type: str) -> DataFrame:
    """All log events of one type, columns unchanged."""
    return log.where(F.col("event_type") == F.lit(event_type))


def latest_updates(log: DataFrame) -> DataFrame:
    """Per pipeline: its latest update id, name and creation time."""
    created = events_of_type(log, "create_update")
    best = created.groupBy(F.col("origin.pipeline_id").alias("pipeline_id")).agg(
        F.max(F.struct(F.col("timestamp"), F.col("origin.update_id").alias("update_id"),
                       F.col("origin.pipeline_name").alias("pipeline_name"))).alias("m"))
    return best.select("pipeline_id", F.col("m.pipeline_name").alias("pipeline_name"),
                       F.col("m.update_id").alias("update_id"),
                       F.col("m.timestamp").alias("created_at"))


def in_latest_update(events: DataFrame, log: DataFrame) -> DataFrame:
    """Events that belong to the latest update of their pipeline (a semi-join)."""
    latest = latest_updates(log).select("pipeline_id", "update_id")
    cond = ((events["origin.pipeline_id"] == latest["pipeline_id"])
            & (events["origin.update_id"] == latest["update_id"]))
    return events.join(latest, cond, "left_semi")


def update_progress_events(log: DataFrame, pipeline_name: str) -> DataFrame:
    """Progress events of the latest update of the pipeline with this name.

    If several pipelines share the name, the one whose latest update is newest wins.
    """
    chosen = (latest_updates(log).where(F.col("pipeline_name") == F.lit(pipeline_name))
              .agg(F.max(F.struct("created_at", "update_id")).getField("update_id")))
    return log.where((F.col("event_type") == "update_progress")
                     & (F.col("origin.update_id") == chosen.scalar()))


def flow_daily_metrics(log: DataFrame) -> DataFrame:
    """Rows written and dropped per flow and UTC day, over progress events with a row count."""
    rows = (events_of_type(log, "flow_progress")
            .where(detail("flow_progress.metrics.num_output_rows").isNotNull()))
    out = rows.groupBy(F.col("origin.flow_name").alias("flow_name"),
                       utc_date(F.col("timestamp")).alias("date")).agg(
        F.sum(detail_long("flow_progress.metrics.num_output_rows")).alias("num_output_rows"),
        F.sum(detail_long("flow_progress.data_quality.dropped_records")).alias("dropped_records"))
    return out.orderBy("flow_name", "date")


def user_action_audit(log: DataFrame) -> DataFrame:
    """When each user action happened, what it was and who did it."""
    return events_of_type(log, "user_action").select(
        "timestamp", detail("user_action.action").alias("action"),
        detail("user_action.user_name").alias("user_name"))


def latest_lineage(log: DataFrame) -> DataFrame:
    """Each output dataset of each pipeline's latest update with its input list (JSON text)."""
    defs = in_latest_update(events_of_type(log, "flow_definition"), log)
    return defs.select(F.col("origin.pipeline_id").alias("pipeline_id"),
                       detail("flow_definition.output_dataset").alias("output_dataset"),
                       detail("flow_definition.input_datasets").alias("input_datasets"))


def expectations(progress: DataFrame, *keep: Column) -> DataFrame:
    """One row per expectation result in flow-progress events, with `keep` columns.

    passed and failed are 64-bit; a missing or empty list gives no row.
    """
    parsed = F.from_json(detail("flow_progress.data_quality.expectations"), EXPECTATION_SCHEMA)
    exploded = progress.select(*keep, F.explode(parsed).alias("e"))
    return exploded.select(*[c for c in exploded.columns if c != "e"],
                           F.col("e.name").alias("expectation"),
                           F.col("e.dataset").alias("dataset"),
                           F.col("e.passed_records").try_cast("bigint").alias("passed"),
                           F.col("e.failed_records").try_cast("bigint").alias("failed"))


def expectation_report(log: DataFrame) -> DataFrame:
    """Passing and failing rows per pipeline, dataset and rule in each latest update."""
    progress = in_latest_update(events_of_type(log, "flow_progress"), log)
    rows = expectations(progress, F.col("origin.pipeline_id").alias("pipeline_id"))
    return rows.groupBy("pipeline_id", "dataset", "expectation").agg(
        F.sum("passed").alias("passing_records"), F.sum("failed").alias("failing_records"))


def load_history(log: DataFrame, dataset: str) -> DataFrame:
    """One row per completed write to `dataset`, newest first, numbered from the oldest.

    A write's version is its place within its hour plus the writes of all earlier hours, so
    no task orders the whole history. The hour follows from the row alone.
    """
    writes = (events_of_type(log, "flow_progress")
              .where((F.col("origin.dataset_name") == F.lit(dataset))
                     & (detail("flow_progress.status") == "COMPLETED"))
              .select(F.col("origin.update_id").alias("update_id"),
                      F.col("timestamp").alias("written_at"),
                      detail_long("flow_progress.metrics.num_output_rows").alias("rows_written")))
    writes = writes.withColumn("hour", utc_hour(F.col("written_at")))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = writes.groupBy("hour").agg(F.count("*").alias("n")).select(
        F.col("hour").alias("of_hour"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("hour").orderBy("written_at", "update_id"))
    numbered = (writes.withColumn("within", within).join(hours, F.col("hour").eqNullSafe(F.col("of_hour")))
                .select("update_id", "written_at", "rows_written",
                        (F.col("earlier") + F.col("within")).cast("bigint").alias("version")))
    return numbered.orderBy(F.desc("written_at"), F.desc("update_id"))


def _update_created(log: DataFrame) -> DataFrame:
    return (events_of_type(log, "create_update")
            .groupBy(F.col("origin.update_id").alias("update_id"))
            .agg(F.min("timestamp").alias("created_at")))


def expectation_history(log: DataFrame) -> DataFrame:
    """Rule results per update, dataset and rule over all updates, with the failed share."""
    rows = expectations(events_of_type(log, "flow_progress"),
                        F.col("origin.update_id").alias("update_id"))
    sums = rows.groupBy("update_id", "dataset", "expectation").agg(
        F.sum("passed").alias("passed"), F.sum("failed").alias("failed"))
    total = F.col("passed") + F.col("failed")
    out = sums.join(_update_created(log), "update_id", "left")
    return out.select("update_id", "created_at", "dataset", "expectation", "passed", "failed",
                      F.when(total != 0, F.col("failed") / total).alias("failed_share"))


def flow_failures(log: DataFrame) -> DataFrame:
    """Failed flows with their update, time and the first exception's class and message."""
    failed = (events_of_type(log, "flow_progress")
              .where(detail("flow_progress.status") == "FAILED"))
    return failed.select(
        F.col("origin.pipeline_name").alias("pipeline_name"),
        F.col("origin.update_id").alias("update_id"), F.col("origin.flow_name").alias("flow_name"),
        F.col("timestamp").alias("failed_at"),
        F.get_json_object("error", "$.exceptions[0].class_name").alias("error_class"),
        F.get_json_object("error", "$.exceptions[0].message").alias("error_message"))


def update_durations(log: DataFrame) -> DataFrame:
    """Per created update: its final state, when it ended and how long it ran."""
    state = detail("update_progress.state")
    ends = (events_of_type(log, "update_progress").where(state.isin(FINAL_UPDATE_STATES))
            .groupBy(F.col("origin.update_id").alias("update_id"))
            .agg(F.max(F.struct(F.col("timestamp"), F.col("id"), state.alias("state"))).alias("m")))
    created = events_of_type(log, "create_update").select(
        F.col("origin.pipeline_id").alias("pipeline_id"),
        F.col("origin.update_id").alias("update_id"), F.col("timestamp").alias("created_at"))
    out = created.join(ends, "update_id", "left")
    return out.select("pipeline_id", "update_id", "created_at",
                      F.col("m.state").alias("final_state"), F.col("m.timestamp").alias("ended_at"),
                      seconds_between(F.col("created_at"), F.col("m.timestamp")).alias("duration_seconds"))


def flow_throughput(log: DataFrame) -> DataFrame:
    """Rows per second of each completed flow per update, from its first progress event."""
    progress = events_of_type(log, "flow_progress")
    completed = F.when(detail("flow_progress.status") == "COMPLETED", F.struct(
        F.col("timestamp"), F.col("id"),
        detail_long("flow_progress.metrics.num_output_rows").alias("rows")))
    per_flow = progress.groupBy(F.col("origin.update_id").alias("update_id"),
                                F.col("origin.flow_name").alias("flow_name")).agg(
        F.min("timestamp").alias("started_at"), F.max(completed).alias("c"))
    done = per_flow.where(F.col("c").isNotNull())
    seconds = seconds_between(F.col("started_at"), F.col("c.timestamp"))
    return done.select("update_id", "flow_name", F.col("c.rows").alias("rows"), "started_at",
                       F.col("c.timestamp").alias("completed_at"), seconds.alias("seconds"),
                       F.when(seconds != 0, F.col("c.rows") / seconds).alias("rows_per_second"))


def dropped_rows_by_rule_daily(log: DataFrame) -> DataFrame:
    """Passed and failed rows per UTC day, dataset and rule, with contributing updates."""
    rows = expectations(events_of_type(log, "flow_progress"),
                        utc_date(F.col("timestamp")).alias("date"),
                        F.col("origin.update_id").alias("update_id"))
    return rows.groupBy("date", "dataset", "expectation").agg(
        F.sum("passed").alias("passed"), F.sum("failed").alias("failed"),
        F.count_distinct("update_id").alias("updates"))


def dataset_freshness(log: DataFrame) -> DataFrame:
    """Per dataset: last successful write, its row count and hours behind the newest event."""
    completed = (events_of_type(log, "flow_progress")
                 .where(detail("flow_progress.status") == "COMPLETED"))
    last = completed.groupBy(F.col("origin.dataset_name").alias("dataset_name")).agg(
        F.max(F.struct(F.col("timestamp"), F.col("id"),
                       detail_long("flow_progress.metrics.num_output_rows").alias("rows"))).alias("m"))
    newest = log.agg(F.max("timestamp")).scalar()
    return last.select("dataset_name", F.col("m.timestamp").alias("last_completed_at"),
                       F.col("m.rows").alias("last_rows"),
                       (seconds_between(F.col("m.timestamp"), newest) / 3600.0).alias("lag_hours"))
