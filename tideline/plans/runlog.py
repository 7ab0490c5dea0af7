"""Batch jobs over a pipeline run log stored as `pipeline_log.parquet` in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.operators import impact, runlog
from tideline.operators.tables import snapshot_table
from tideline.sources.tables import load
from tideline.workspace import workspace


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "pipeline_log")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Any `n` rows of the run log for a quick look."""
    return _log(spark, data_dir).limit(n)


def latest_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pipeline's most recent update id and when it was created."""
    return runlog.latest_updates(_log(spark, data_dir))


def run_log_events_of_type(spark: SparkSession, data_dir: str,
                           event_type: str = "flow_progress") -> DataFrame:
    """All run-log events of one type."""
    return runlog.events_of_type(_log(spark, data_dir), event_type)


def update_progress_events(spark: SparkSession, data_dir: str,
                           pipeline_name: str = "tracking_events") -> DataFrame:
    """Progress events of the latest update of the named pipeline."""
    return runlog.update_progress_events(_log(spark, data_dir), pipeline_name)


def flow_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written and dropped per flow and UTC day over all runs."""
    return runlog.flow_daily_metrics(_log(spark, data_dir))


def user_action_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who did what to the pipelines, and when."""
    return runlog.user_action_audit(_log(spark, data_dir))


def latest_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outputs of each pipeline's latest update with the datasets they read."""
    return runlog.latest_lineage(_log(spark, data_dir))


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passing and failing rows per dataset and rule in each pipeline's latest update."""
    return runlog.expectation_report(_log(spark, data_dir))


def load_history(spark: SparkSession, data_dir: str, dataset: str = "tracking_bronze") -> DataFrame:
    """Completed writes to one table, newest first, with rows written and a version number."""
    return runlog.load_history(_log(spark, data_dir), dataset)


def expectation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule results per update, dataset and rule across all updates."""
    return runlog.expectation_history(_log(spark, data_dir))


def flow_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed flows with their update, time and error."""
    return runlog.flow_failures(_log(spark, data_dir))


def update_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each update ran and how it ended."""
    return runlog.update_durations(_log(spark, data_dir))


def flow_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per second of each completed flow in each update."""
    return runlog.flow_throughput(_log(spark, data_dir))


def dropped_rows_by_rule_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing rows per UTC day, dataset and rule over all updates."""
    return runlog.dropped_rows_by_rule_daily(_log(spark, data_dir))


def dataset_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset: last successful write and how far it lags the newest log event."""
    return runlog.dataset_freshness(_log(spark, data_dir))


def failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dataset downstream of each failed one, and when the failed one was written again."""
    return impact.failure_impact(_log(spark, data_dir))


def log_snapshot_table(spark: SparkSession, data_dir: str,
                       table: str = "pipeline_log_snapshot") -> DataFrame:
    """Replace `table` with a point-in-time copy of the run log and read it back."""
    return snapshot_table(spark, _log(spark, data_dir), table, workspace(spark, "tables", table))
