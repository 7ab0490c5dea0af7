"""Reports over raw and clean tracking events.

Every report is a grouped aggregation that Spark runs as a map-side partial aggregate, a
shuffle on the grouping keys and a final aggregate. Exact distinct counts shuffle on
(group, uuid) first, so one application or device holding a third of all rows does not
load one task. Inputs are DataFrames of raw rows (text fields) or clean rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.clean import (
    TIME_FIELDS, paying_flag, seconds_between, utc_date, utm_value, UTM_PARAMS,
)


def utm_attribution(raw: DataFrame) -> DataFrame:
    """Campaign parameters of each distinct entrance URL (NULL URL included)."""
    uris = (raw.select(F.get_json_object("user_properties", "$.entrance_uri").alias("entrance_uri"))
            .distinct())
    return uris.select("entrance_uri",
                       *[utm_value(F.col("entrance_uri"), p).alias(f"up_utm_{p}")
                         for p in UTM_PARAMS])


def house_id_lines(clean_rows: DataFrame) -> DataFrame:
    """Lines per distinct house id text (NULL included)."""
    return clean_rows.groupBy("ep_house_id").agg(F.count(F.lit(1)).alias("lines"))


def paying_values(raw: DataFrame) -> DataFrame:
    """Lines per distinct raw paying text, with the boolean it reads as."""
    counted = raw.groupBy("paying").agg(F.count(F.lit(1)).alias("lines"))
    return counted.select("paying", paying_flag(F.col("paying")).alias("is_paying"), "lines")


def timestamp_field_stats(raw_and_clean: DataFrame) -> DataFrame:
    """Per raw time field: rows with text, rows that parse, least and greatest value.

    Input holds each raw time field and its parsed clean column. One pass computes all
    seven fields' aggregates; `stack` then turns the single row into seven.
    """
    aggs, stack_args = [], []
    for i, (raw, ts) in enumerate(TIME_FIELDS.items()):
        aggs += [F.count(raw).alias(f"t{i}"), F.count(ts).alias(f"p{i}"),
                 F.min(ts).alias(f"lo{i}"), F.max(ts).alias(f"hi{i}")]
        stack_args.append(f"'{raw}', t{i}, p{i}, lo{i}, hi{i}")
    one = raw_and_clean.agg(*aggs)
    return one.selectExpr(
        f"stack({len(TIME_FIELDS)}, {', '.join(stack_args)}) "
        "as (field_name, text_rows, parsed_rows, min_ts, max_ts)")


def events_per_day(clean_rows: DataFrame) -> DataFrame:
    """Rows per UTC day of ts_event (NULL day for unparsable times)."""
    return (clean_rows.groupBy(utc_date(F.col("ts_event")).alias("event_date"))
            .agg(F.count(F.lit(1)).alias("rows")))


def bad_timestamps(raw_and_clean: DataFrame) -> DataFrame:
    """Per app and time field: rows, NULL text, text that does not parse, and that share."""
    aggs, stack_args = [F.count(F.lit(1)).alias("rows")], []
    for i, (raw, ts) in enumerate(TIME_FIELDS.items()):
        aggs += [F.count_if(F.col(raw).isNull()).alias(f"n{i}"),
                 F.count_if(F.col(raw).isNotNull() & F.col(ts).isNull()).alias(f"b{i}")]
        stack_args.append(f"'{raw}', n{i}, b{i}")
    per_app = raw_and_clean.groupBy("id_app").agg(*aggs)
    stacked = per_app.selectExpr(
        "id_app", "rows",
        f"stack({len(TIME_FIELDS)}, {', '.join(stack_args)}) as (field_name, null_text, bad_text)")
    return stacked.select("id_app", "field_name", "rows", "null_text", "bad_text",
                          (F.col("bad_text") / F.col("rows")).alias("bad_share"))


def corrupt_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not blank and not exactly one JSON object, with their length."""
    from tideline.functions.json_lines import is_blank, is_json_object
    line = F.col("line")
    bad = lines.where(~is_blank(line) & ~is_json_object(line))
    return bad.select("file_path", "line_no", "line", F.char_length(line).alias("line_length"))


def row_count(table: DataFrame) -> DataFrame:
    """Rows of a table, as one row."""
    return table.agg(F.count(F.lit(1)).alias("rows"))


def avg_daily_rows(clean_rows: DataFrame) -> DataFrame:
    """Days with rows, rows that have a day, and the mean rows per such day."""
    daily = (clean_rows.where(F.col("ts_event").isNotNull())
             .groupBy(utc_date(F.col("ts_event")).alias("d")).agg(F.count(F.lit(1)).alias("n")))
    return daily.agg(F.count(F.lit(1)).alias("days"),
                     F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_in_days"),
                     F.avg("n").cast("double").alias("avg_rows_per_day"))


def distinct_events_by_app(clean_rows: DataFrame) -> DataFrame:
    """Exact distinct uuid per app, largest first, ties by app with NULL last."""
    return (clean_rows.groupBy("id_app").agg(F.count_distinct("uuid").alias("distinct_events"))
            .orderBy(F.desc("distinct_events"), F.asc_nulls_last("id_app")))


def approx_distinct_events_by_app(clean_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct uuid per app (relative standard error `rsd`)."""
    return clean_rows.groupBy("id_app").agg(
        F.approx_count_distinct("uuid", rsd).cast("double").alias("approx_events"))


def approx_daily_distinct_devices(clean_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per UTC day of ts_event."""
    return (clean_rows.groupBy(utc_date(F.col("ts_event")).alias("event_date"))
            .agg(F.approx_count_distinct("id_device", rsd).cast("double").alias("approx_devices")))


def ingest_lag_percentiles(clean_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of upload delay (seconds) per app, with exact row counts."""
    lag = seconds_between(F.col("ts_event"), F.col("ts_server_uploaded"))
    rows = (clean_rows.where(F.col("ts_event").isNotNull() & F.col("ts_server_uploaded").isNotNull())
            .select("id_app", lag.alias("lag")))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("id_app").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return out.select("id_app", "rows", *[F.col("q")[i].alias(n)
                                          for i, n in enumerate(["p50", "p90", "p99"])])


def top_event_types_by_app(clean_rows: DataFrame, k: int = 3) -> DataFrame:
    """The k event types with most distinct uuid per app; ties by type, NULL last.

    The window runs over the aggregated (app, type) counts, one row per pair.
    """
    counts = clean_rows.groupBy("id_app", "event_type").agg(F.count_distinct("uuid").alias("events"))
    w = Window.partitionBy("id_app").orderBy(F.desc("events"), F.asc_nulls_last("event_type"))
    ranked = counts.select("id_app", F.row_number().over(w).alias("type_rank"), "event_type", "events")
    return ranked.where(F.col("type_rank") <= k)


def slice_rows(clean_rows: DataFrame, app: str, event_type: str) -> DataFrame:
    """Clean rows of one app and event type, both compared as exact text."""
    return clean_rows.where((F.col("id_app") == F.lit(app).cast("string"))
                            & (F.col("event_type") == F.lit(event_type).cast("string")))


def partition_pairs(raw: DataFrame, app: str = "app", event_type: str = "event_type") -> DataFrame:
    """Distinct (app, event type) pairs, NULL a value of its own."""
    return raw.select(F.col(app).alias("app"), F.col(event_type).alias("event_type")).distinct()


def field_presence(lines: DataFrame) -> DataFrame:
    """Top-level keys of JSON-object lines: lines holding each key (null values included)."""
    from tideline.functions.json_lines import top_level_keys
    keys = lines.select(F.explode(top_level_keys(F.col("line"))).alias("field_name"))
    return (keys.groupBy("field_name").agg(F.count(F.lit(1)).alias("lines_with_field"))
            .select("field_name", F.lit("string").alias("data_type"), "lines_with_field"))


def utm_campaign_report(clean_rows: DataFrame) -> DataFrame:
    """Distinct events and devices per app and campaign source, medium and name."""
    keys = ["id_app", "up_utm_source", "up_utm_medium", "up_utm_campaign"]
    return clean_rows.groupBy(*keys).agg(F.count_distinct("uuid").alias("events"),
                                         F.count_distinct("id_device").alias("devices"))


def daily_events_by_slice(clean_rows: DataFrame) -> DataFrame:
    """Rows and distinct uuid per UTC day, app and event type."""
    day = utc_date(F.col("ts_event")).alias("event_date")
    return clean_rows.groupBy(day, "id_app", "event_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("uuid").alias("distinct_events"))


def late_events_report(clean_rows: DataFrame) -> DataFrame:
    """Per app and upload day: rows, rows over 1 h and 24 h late, and the worst lateness."""
    late_s = seconds_between(F.col("ts_event"), F.col("ts_server_uploaded"))
    rows = (clean_rows.where(F.col("ts_event").isNotNull() & F.col("ts_server_uploaded").isNotNull())
            .select("id_app", utc_date(F.col("ts_server_uploaded")).alias("upload_date"),
                    late_s.alias("late_s")))
    return rows.groupBy("id_app", "upload_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("late_s") > 3600).alias("late_1h"),
        F.count_if(F.col("late_s") > 86400).alias("late_1d"),
        (F.max("late_s") / 3600.0).alias("max_lateness_hours"))


def device_activity(clean_rows: DataFrame) -> DataFrame:
    """Per device: distinct events, first/last event time, apps, users, share of all events.

    The share's denominator is one global distinct count, evaluated once as a scalar
    subquery.
    """
    per_device = (clean_rows.where(F.col("id_device").isNotNull()).groupBy("id_device").agg(
        F.count_distinct("uuid").alias("events"), F.min("ts_event").alias("first_event"),
        F.max("ts_event").alias("last_event"), F.count_distinct("id_app").alias("apps"),
        F.count_distinct("id_user").alias("users")))
    total = clean_rows.agg(F.count_distinct("uuid")).scalar()
    return per_device.select("id_device", "events", "first_event", "last_event", "apps", "users",
                             (F.col("events") / total).alias("event_share"))


def session_summary(clean_rows: DataFrame) -> DataFrame:
    """Per (device, session): distinct events, start, end, duration, distinct event types."""
    rows = clean_rows.where(F.col("id_device").isNotNull() & F.col("id_session").isNotNull()
                            & (F.col("id_session") != "-1"))
    out = rows.groupBy("id_device", "id_session").agg(
        F.count_distinct("uuid").alias("events"), F.min("ts_event").alias("started_at"),
        F.max("ts_event").alias("ended_at"), F.count_distinct("event_type").alias("event_types"))
    return out.select("id_device", "id_session", "events", "started_at", "ended_at",
                      seconds_between(F.col("started_at"), F.col("ended_at")).alias("duration_seconds"),
                      "event_types")


def paying_users_daily(clean_rows: DataFrame) -> DataFrame:
    """Active users and users with a paying event per UTC day and app.

    Rows first collapse to (day, app, user, paid-any) so the distinct counts read one row
    per user and group.
    """
    per_user = (clean_rows.where(F.col("id_user").isNotNull())
                .groupBy(utc_date(F.col("ts_event")).alias("event_date"), "id_app", "id_user")
                .agg(F.max(F.coalesce(F.col("is_paying"), F.lit(False))).alias("paid")))
    return per_user.groupBy("event_date", "id_app").agg(
        F.count(F.lit(1)).alias("active_users"), F.count_if("paid").alias("paying_users"))


def device_retention_weekly(clean_rows: DataFrame) -> DataFrame:
    """Share of the devices first seen in a week that come back, per app and later week.

    Weeks start on Monday, UTC. Each device collapses to the set of its weeks before anything
    is counted, so one that sends very many events weighs no more than others.
    """
    day = utc_date(F.col("ts_event"))
    weeks = (clean_rows.where("id_app IS NOT NULL AND id_device IS NOT NULL AND ts_event IS NOT NULL")
             .groupBy("id_app", "id_device").agg(F.collect_set(F.date_sub(day, F.weekday(day))).alias("weeks")))
    active = (weeks.select("id_app", F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy("id_app", "cohort_week",
                       (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_number"))
              .agg(F.count("*").alias("active_devices")))
    cohort = Window.partitionBy("id_app", "cohort_week")
    sized = active.withColumn("cohort_devices", F.max("active_devices").over(cohort))  # all are active in week 0
    return sized.select("id_app", "cohort_week", "week_number", "cohort_devices", "active_devices",
                        (F.col("active_devices") / F.col("cohort_devices")).alias("retention"))


def house_views_daily(clean_rows: DataFrame, event_type: str = "listing_page_viewed") -> DataFrame:
    """Listing views (distinct uuid) and viewing devices per UTC day and house id."""
    rows = clean_rows.where((F.col("event_type") == F.lit(event_type))
                            & F.col("ep_house_id").isNotNull())
    return rows.groupBy(utc_date(F.col("ts_event")).alias("event_date"), "ep_house_id").agg(
        F.count_distinct("uuid").alias("views"), F.count_distinct("id_device").alias("viewers"))


def first_touch_attribution(clean_rows: DataFrame) -> DataFrame:
    """Each user's campaign source, medium and name from their earliest event.

    `min` over a (time, uuid, ...) struct picks the earliest row, ties by smallest uuid; it
    aggregates partially on the map side, so a heavy user costs no more than a light one.
    """
    rows = clean_rows.where(F.col("id_user").isNotNull() & F.col("ts_event").isNotNull())
    first = rows.groupBy("id_user").agg(F.min(F.struct(
        "ts_event", "uuid", "up_utm_source", "up_utm_medium", "up_utm_campaign")).alias("f"))
    return first.select("id_user", F.col("f.ts_event").alias("first_event_at"),
                        F.col("f.up_utm_source").alias("up_utm_source"),
                        F.col("f.up_utm_medium").alias("up_utm_medium"),
                        F.col("f.up_utm_campaign").alias("up_utm_campaign"))


def events_by_country_platform(clean_rows: DataFrame) -> DataFrame:
    """Distinct events and devices per UTC day, country and platform."""
    day = utc_date(F.col("ts_event")).alias("event_date")
    return clean_rows.groupBy(day, "country", "platform").agg(
        F.count_distinct("uuid").alias("events"), F.count_distinct("id_device").alias("devices"))


def _arrivals(files: DataFrame) -> DataFrame:
    return files.select("file_path", F.col("modified_at").alias("arrived_at"))


def duplicate_events_report(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file: lines that are new events, repeats, resends, bad or keyless.

    Each uuid's first occurrence is the smallest (arrival, file, line) - one grouped `min`
    that combines on the map side. Joining it back classifies every line: another file
    means sent before, the same file at a later line a repeat, the same line a new event.
    """
    from tideline.functions.json_lines import is_blank, object_fields
    ok, obj = object_fields(F.col("line"), ["uuid"])
    rows = (lines.where(~is_blank(F.col("line"))).join(_arrivals(files), "file_path", "left")
            .select("file_path", "line_no", "arrived_at", ok.alias("ok"), obj.getField("uuid").alias("uuid")))
    keyed = rows.where(F.col("ok") & F.col("uuid").isNotNull())
    first = keyed.groupBy("uuid").agg(F.min(F.struct("arrived_at", "file_path", "line_no")).alias("first"))
    classified = rows.join(first, "uuid", "left").select(
        "file_path", "arrived_at",
        F.when(~F.col("ok"), "bad").when(F.col("uuid").isNull(), "null_uuid")
        .when(F.col("first.file_path") != F.col("file_path"), "seen_before")
        .when(F.col("first.line_no") != F.col("line_no"), "repeat")
        .otherwise("new").alias("kind"))
    kind = F.col("kind")
    return classified.groupBy("file_path").agg(
        F.max("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("lines"),
        F.count_if(kind == "bad").alias("bad_lines"), F.count_if(kind == "null_uuid").alias("null_uuid_lines"),
        F.count_if(kind == "seen_before").alias("seen_before"),
        F.count_if(kind == "repeat").alias("repeats_in_file"), F.count_if(kind == "new").alias("new_events"))


def schema_drift_report(lines: DataFrame, files: DataFrame) -> DataFrame:
    """When each top-level field first arrived, and in how many files and lines it shows."""
    from tideline.functions.json_lines import top_level_keys
    keyed = lines.select("file_path", top_level_keys(F.col("line")).alias("keys")).where(F.col("keys").isNotNull())
    total = keyed.agg(F.count(F.lit(1))).scalar()
    # Lines are only counted, which hashing does in little memory; what follows sees a row per file and field.
    per_file = (keyed.select("file_path", F.explode("keys").alias("field_name"))
                .groupBy("file_path", "field_name").agg(F.count(F.lit(1)).alias("lines")))
    out = per_file.join(_arrivals(files), "file_path", "left").groupBy("field_name").agg(
        F.min(F.struct("arrived_at", "file_path")).alias("first"),
        F.count_distinct("file_path").alias("files_with_field"), F.sum("lines").alias("lines_with_field"))
    return out.select("field_name", F.col("first.file_path").alias("first_file"),
                      F.col("first.arrived_at").alias("first_seen_at"), "files_with_field",
                      "lines_with_field", (F.col("lines_with_field") / total).alias("line_share"))


EXPORT_NAME = r"^(.*/)?([^/_]+)_(\d{4}-\d{2}-\d{2})_(\d{2})#[^/]*$"


def hourly_file_arrivals(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Files, lines and arrival delay per app and export hour, with empty hours filled in.

    Hours come from each app's first to last export hour (`sequence`, one row per hour
    per app); per-hour counts are joined onto them.
    """
    from tideline.functions.clean import parse_timestamp
    from tideline.functions.json_lines import is_blank
    name = F.col("file_path")
    data = files.where(name.rlike(EXPORT_NAME)).select(
        "file_path", "modified_at", F.regexp_extract(name, EXPORT_NAME, 2).alias("app"),
        parse_timestamp(F.concat(F.regexp_extract(name, EXPORT_NAME, 3), F.lit(" "),
                                 F.regexp_extract(name, EXPORT_NAME, 4), F.lit(":00:00"))).alias("export_hour"))
    line_counts = (lines.where(~is_blank(F.col("line"))).groupBy("file_path")
                   .agg(F.count(F.lit(1)).alias("n")))
    per_hour = (data.join(line_counts, "file_path", "left").groupBy("app", "export_hour")
                .agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("n"), F.lit(0)).alias("lines"),
                     F.max("modified_at").alias("last_arrival")))
    hours = (data.groupBy("app").agg(F.min("export_hour").alias("lo"), F.max("export_hour").alias("hi"))
             .select("app", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("export_hour")))
    out = hours.join(per_hour, ["app", "export_hour"], "left")
    due = F.col("export_hour") + F.expr("INTERVAL 1 HOUR")
    return out.select("app", "export_hour", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
                      F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), "last_arrival",
                      (seconds_between(due, F.col("last_arrival")) / 60.0).alias("delay_minutes"))


def session_funnel(clean_rows: DataFrame, steps=("home_page_viewed", "listing_page_viewed",
                                                 "visit_scheduled")) -> DataFrame:
    """Device sessions reaching each step of a funnel in order, per app and session day.

    Per session, the first time of each step comes from one grouped aggregation; a
    session reaches step k when it reached step k-1 and its first step-k event is not
    earlier than the first event of step k-1.
    """
    rows = clean_rows.where(F.col("id_device").isNotNull() & F.col("id_session").isNotNull()
                            & (F.col("id_session") != "-1"))
    firsts = [F.min(F.when(F.col("event_type") == F.lit(s), F.col("ts_event"))).alias(f"s{i}")
              for i, s in enumerate(steps)]
    per = rows.groupBy("id_app", "id_device", "id_session").agg(F.min("ts_event").alias("start"), *firsts)
    reached = [F.col("s0").isNotNull()]
    for i in range(1, len(steps)):
        reached.append(reached[-1] & F.col(f"s{i}").isNotNull() & (F.col(f"s{i}") >= F.col(f"s{i - 1}")))
    return per.groupBy("id_app", utc_date(F.col("start")).alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count_if(r).alias(f"step{i + 1}_{steps[i]}") for i, r in enumerate(reached)])


def campaign_conversion(clean_rows: DataFrame, goal: str = "visit_scheduled", days: int = 7) -> DataFrame:
    """Per first-touch campaign source and medium: users, users reaching `goal` within
    `days` days of their first event, and that share.

    One grouped aggregation per user finds the first event (earliest time, then smallest
    uuid) and the first goal event; both combine on the map side, so a heavy user costs
    no more than a light one.
    """
    rows = clean_rows.where(F.col("id_user").isNotNull() & F.col("ts_event").isNotNull())
    per_user = rows.groupBy("id_user").agg(
        F.min(F.struct("ts_event", "uuid", "up_utm_source", "up_utm_medium")).alias("f"),
        F.min(F.when(F.col("event_type") == F.lit(goal), F.col("ts_event"))).alias("goal_at"))
    reached = F.col("goal_at").isNotNull() & (
        F.col("goal_at") <= F.col("f.ts_event") + F.make_interval(days=F.lit(days)))
    out = per_user.groupBy(F.col("f.up_utm_source").alias("up_utm_source"),
                           F.col("f.up_utm_medium").alias("up_utm_medium")).agg(
        F.count(F.lit(1)).alias("users"), F.count_if(reached).alias("converted"))
    return out.withColumn("conversion_rate", F.col("converted") / F.col("users"))
