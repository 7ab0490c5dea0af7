"""Batch jobs over the delivered tracking lines of a data folder.

Each job takes a session and the folder holding `tracking_lines.parquet` (and, where named,
`landing_files.parquet`) and returns a lazy DataFrame. Jobs parse only the JSON fields
their columns need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.clean import TIME_FIELDS, clean_columns
from tideline.operators import identity, quality, reports, volumes
from tideline.sources.tables import clean_events as _clean_events
from tideline.sources.tables import clean_table, load, load_lines, parsed_events, raw_events


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_lines(spark, data_dir, "tracking_lines")


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 53 clean columns for every tracking line that is one JSON object."""
    return _clean_events(_lines(spark, data_dir))


def utm_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign source, medium, name, content and term of each distinct entrance URL."""
    return reports.utm_attribution(parsed_events(_lines(spark, data_dir), ["user_properties"]))


def house_id_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per distinct house id read from the event properties."""
    return reports.house_id_lines(_clean_events(_lines(spark, data_dir), ["ep_house_id"]))


def paying_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct paying text with the boolean it reads as and its line count."""
    return reports.paying_values(parsed_events(_lines(spark, data_dir), ["paying"]))


def _raw_and_clean_times(lines: DataFrame, extra: list[str] = ()) -> DataFrame:
    raw = parsed_events(lines, [*extra, *TIME_FIELDS])
    return raw.select(*extra, *TIME_FIELDS, *clean_columns(TIME_FIELDS.values()))


def event_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw time field: rows with text, rows that parse, and the parsed range."""
    return reports.timestamp_field_stats(_raw_and_clean_times(_lines(spark, data_dir)))


def event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracking events per UTC day of their event time."""
    return reports.events_per_day(_clean_events(_lines(spark, data_dir), ["ts_event"]))


def bad_timestamp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app and time field: rows, missing time text and text that does not parse."""
    rows = _raw_and_clean_times(_lines(spark, data_dir), ["app"]).withColumnRenamed("app", "id_app")
    return reports.bad_timestamps(rows)


def corrupt_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracking lines that are not one JSON object, with file, position and length."""
    return reports.corrupt_lines(_lines(spark, data_dir))


def _rules_load(spark: SparkSession, rows: DataFrame, rules, job: str, dataset: str, drop: bool) -> dict:
    from tideline.streaming.runlog import RunLog
    from tideline.workspace import run_folder
    base = run_folder(spark, job)
    log = RunLog(spark, f"{base}/system/events", "tracking_rules")
    update = log.begin_update()
    log.flow_definition(update, dataset, [])
    return quality.load_with_rules(spark, rows, rules, f"{base}/tables/{dataset}", log, update, dataset, drop)


def expect_or_drop_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw rows (one per non-blank line; bad lines have a NULL uuid) under rule
    valid_uuid: rows without a uuid are dropped, and the counts go to a run log."""
    from tideline.functions.clean import RAW_FIELDS
    raw = raw_events(_lines(spark, data_dir), RAW_FIELDS).drop("_line", "_is_object")
    rules = {"valid_uuid": F.col("uuid").isNotNull()}
    counts = _rules_load(spark, raw, rules, "expect-or-drop", "tracking_bronze", drop=True)
    return quality.rule_rows(spark, counts, with_input=True)


def expect_warn_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean rows under three warning rules counted in one pass; no row is dropped
    and the counts go to a run log."""
    rows = _clean_events(_lines(spark, data_dir))
    counts = _rules_load(spark, rows, quality.tracking_warn_rules(), "expect-warn", "tracking_silver", drop=False)
    return quality.rule_rows(spark, counts, with_input=False)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the clean events table (clean rows with a uuid, repeats kept)."""
    return reports.row_count(clean_table(_lines(spark, data_dir), ["uuid"]))


def avg_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clean rows per UTC day of event time, over days that have rows."""
    return reports.avg_daily_rows(clean_table(_lines(spark, data_dir), ["ts_event"]))


def distinct_events_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct events per application, largest first."""
    return reports.distinct_events_by_app(clean_table(_lines(spark, data_dir), ["id_app", "uuid"]))


def approx_distinct_events_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct events per application (HyperLogLog++, about 1% error)."""
    rows = clean_table(_lines(spark, data_dir), ["id_app", "uuid"])
    return reports.approx_distinct_events_by_app(rows)


def approx_daily_distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices per UTC day of event time."""
    rows = clean_table(_lines(spark, data_dir), ["ts_event", "id_device"])
    return reports.approx_daily_distinct_devices(rows)


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of event-to-upload delay per app."""
    rows = clean_table(_lines(spark, data_dir), ["id_app", "ts_event", "ts_server_uploaded"])
    return reports.ingest_lag_percentiles(rows)


def top_event_types_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three event types with most distinct events in each application."""
    rows = clean_table(_lines(spark, data_dir), ["id_app", "event_type", "uuid"])
    return reports.top_event_types_by_app(rows)


def slice_filter(spark: SparkSession, data_dir: str, app: str = "2381904",
                 event_type: str = "listing_page_viewed") -> DataFrame:
    """Clean rows of one application and event type, compared as exact text."""
    return reports.slice_rows(_clean_events(_lines(spark, data_dir)), app, event_type)


def partition_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (app, event type) pairs of the parsed tracking lines."""
    return reports.partition_pairs(parsed_events(_lines(spark, data_dir), ["app", "event_type"]))


def infer_string_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level fields of the JSON-object lines, all typed string, with their line counts."""
    return reports.field_presence(_lines(spark, data_dir))


def utm_campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events and devices per app and campaign source, medium and name."""
    cols = ["id_app", "up_utm_source", "up_utm_medium", "up_utm_campaign", "uuid", "id_device"]
    return reports.utm_campaign_report(clean_table(_lines(spark, data_dir), cols))


def daily_events_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct events per UTC day, application and event type."""
    rows = _clean_events(_lines(spark, data_dir), ["ts_event", "id_app", "event_type", "uuid"])
    return reports.daily_events_by_slice(rows)


def late_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload delay per app and upload day: rows over 1 h and 24 h late, worst delay."""
    rows = clean_table(_lines(spark, data_dir), ["id_app", "ts_event", "ts_server_uploaded"])
    return reports.late_events_report(rows)


def device_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: distinct events, time range, apps, users and share of all events."""
    cols = ["id_device", "uuid", "ts_event", "id_app", "id_user"]
    return reports.device_activity(clean_table(_lines(spark, data_dir), cols))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device session: distinct events, start, end, duration and event types."""
    cols = ["id_device", "id_session", "uuid", "ts_event", "event_type"]
    return reports.session_summary(clean_table(_lines(spark, data_dir), cols))


def paying_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and paying users per UTC day and application."""
    cols = ["ts_event", "id_app", "id_user", "is_paying"]
    return reports.paying_users_daily(clean_table(_lines(spark, data_dir), cols))


def house_views_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing views and distinct viewing devices per house and UTC day."""
    cols = ["event_type", "ep_house_id", "ts_event", "uuid", "id_device"]
    return reports.house_views_daily(clean_table(_lines(spark, data_dir), cols))


def first_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's campaign source, medium and name from their earliest event."""
    cols = ["id_user", "ts_event", "uuid", "up_utm_source", "up_utm_medium", "up_utm_campaign"]
    return reports.first_touch_attribution(clean_table(_lines(spark, data_dir), cols))


def device_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention of each application's devices by the week they were first seen."""
    return reports.device_retention_weekly(clean_table(_lines(spark, data_dir), ["id_app", "id_device", "ts_event"]))


def events_by_country_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events and devices per UTC day, country and platform."""
    cols = ["ts_event", "country", "platform", "uuid", "id_device"]
    return reports.events_by_country_platform(clean_table(_lines(spark, data_dir), cols))


def slice_volume_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per application, event type and upload day, against the usual volume of the days before."""
    cols = ["id_app", "event_type", "uuid", "ts_server_uploaded"]
    return volumes.slice_volume_watch(clean_table(_lines(spark, data_dir), cols))


def expect_or_fail_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two loads under the must-hold rule valid_event_time: parsable rows only, then all rows.

    Each load writes to a new folder; a load that meets a violating row fails and leaves
    its target without committed rows.
    """
    from tideline.workspace import run_folder
    rows = _clean_events(_lines(spark, data_dir))
    rule = {"valid_event_time": F.col("ts_event").isNotNull()}
    base = run_folder(spark, "expect-or-fail")
    cases = [("parsable_only", rows.where(F.col("ts_event").isNotNull())), ("all", rows)]
    return quality.fail_fast_loads(spark, cases, rule, base)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "landing_files")


def duplicate_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: new events, repeats within the file, resends, bad and keyless lines."""
    return reports.duplicate_events_report(_lines(spark, data_dir), _files(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each top-level field first arrived and how widely it is present."""
    return reports.schema_drift_report(_lines(spark, data_dir), _files(spark, data_dir))


def hourly_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, lines and arrival delay per app and export hour, including hours with no file."""
    return reports.hourly_file_arrivals(_lines(spark, data_dir), _files(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device sessions going from a home-page view to a listing view to a scheduled visit."""
    cols = ["id_app", "id_device", "id_session", "event_type", "ts_event", "uuid"]
    return reports.session_funnel(clean_table(_lines(spark, data_dir), cols))


def campaign_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first-touch campaign source and medium: users and those scheduling a visit within 7 days."""
    cols = ["id_user", "ts_event", "uuid", "event_type", "up_utm_source", "up_utm_medium"]
    return reports.campaign_conversion(clean_table(_lines(spark, data_dir), cols))


def person_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device, user and tracking ids with the person that they belong to."""
    return identity.person_identity(clean_table(_lines(spark, data_dir), identity.ID_COLUMNS.values()))
