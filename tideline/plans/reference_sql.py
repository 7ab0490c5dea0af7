"""Reference SQL (DuckDB dialect) stating what some jobs return, over the data folder's
tables registered as views under their names. Tests run both and compare.

Counters are cast back to BIGINT (DuckDB sums to HUGEINT) and days are taken in UTC.
"""

from __future__ import annotations

# Lines that are one JSON object (DuckDB evaluates both sides of AND, so guard with CASE).
_OBJECTS = """
    SELECT file_path, line_no, line FROM (
      SELECT file_path, line_no, CASE WHEN json_valid(line) THEN line END AS line FROM tracking_lines)
    WHERE json_type(line) = 'OBJECT'
"""

_CLEAN_KEYS = f"""
    SELECT json_extract_string(line, '$.app') AS id_app,
           json_extract_string(line, '$.uuid') AS uuid,
           json_extract_string(line, '$.event_type') AS event_type
    FROM ({_OBJECTS})
"""

ROW_COUNT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows FROM ({_CLEAN_KEYS}) WHERE uuid IS NOT NULL
"""

DISTINCT_EVENTS_BY_APP_SQL = f"""
SELECT id_app, CAST(count(DISTINCT uuid) AS BIGINT) AS distinct_events
FROM ({_CLEAN_KEYS}) WHERE uuid IS NOT NULL
GROUP BY id_app ORDER BY distinct_events DESC, id_app ASC NULLS LAST
"""

PARTITION_PAIRS_SQL = f"""
SELECT DISTINCT id_app AS app, event_type FROM ({_CLEAN_KEYS})
"""

TOP_EVENT_TYPES_BY_APP_SQL = f"""
SELECT id_app, CAST(type_rank AS INTEGER) AS type_rank, event_type, events FROM (
  SELECT id_app, event_type, events,
         row_number() OVER (PARTITION BY id_app ORDER BY events DESC, event_type ASC NULLS LAST) AS type_rank
  FROM (SELECT id_app, event_type, CAST(count(DISTINCT uuid) AS BIGINT) AS events
        FROM ({_CLEAN_KEYS}) WHERE uuid IS NOT NULL GROUP BY id_app, event_type))
WHERE type_rank <= 3
"""

LATEST_UPDATE_SQL = """
SELECT pipeline_id, pipeline_name, update_id, created_at FROM (
  SELECT origin.pipeline_id AS pipeline_id, origin.pipeline_name AS pipeline_name,
         origin.update_id AS update_id, timestamp AS created_at,
         row_number() OVER (PARTITION BY origin.pipeline_id
                            ORDER BY timestamp DESC, origin.update_id DESC) AS rn
  FROM pipeline_log WHERE event_type = 'create_update')
WHERE rn = 1
"""

RUN_LOG_EVENTS_OF_TYPE_SQL = """
SELECT * FROM pipeline_log WHERE event_type = 'flow_progress'
"""

FLOW_DAILY_METRICS_SQL = """
SELECT origin.flow_name AS flow_name,
       CAST(timezone('UTC', timestamp) AS DATE) AS date,
       CAST(sum(TRY_CAST(json_extract_string(details, '$.flow_progress.metrics.num_output_rows') AS BIGINT)) AS BIGINT)
         AS num_output_rows,
       CAST(sum(TRY_CAST(json_extract_string(details, '$.flow_progress.data_quality.dropped_records') AS BIGINT)) AS BIGINT)
         AS dropped_records
FROM pipeline_log
WHERE event_type = 'flow_progress'
  AND json_extract_string(details, '$.flow_progress.metrics.num_output_rows') IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

USER_ACTION_AUDIT_SQL = """
SELECT timestamp, json_extract_string(details, '$.user_action.action') AS action,
       json_extract_string(details, '$.user_action.user_name') AS user_name
FROM pipeline_log WHERE event_type = 'user_action'
"""

_LATEST = f"SELECT pipeline_id, update_id FROM ({LATEST_UPDATE_SQL})"

_EXPECTATIONS = """
unnest(from_json(json_extract(details, '$.flow_progress.data_quality.expectations'),
       '[{"name":"VARCHAR","dataset":"VARCHAR","passed_records":"BIGINT","failed_records":"BIGINT"}]')) AS e
"""

EXPECTATION_REPORT_SQL = f"""
SELECT pipeline_id, e.dataset AS dataset, e.name AS expectation,
       CAST(sum(e.passed_records) AS BIGINT) AS passing_records,
       CAST(sum(e.failed_records) AS BIGINT) AS failing_records
FROM (SELECT origin.pipeline_id AS pipeline_id, {_EXPECTATIONS}
      FROM pipeline_log
      WHERE event_type = 'flow_progress'
        AND (origin.pipeline_id, origin.update_id) IN ({_LATEST}))
GROUP BY 1, 2, 3
"""

DROPPED_ROWS_BY_RULE_DAILY_SQL = f"""
SELECT date, e.dataset AS dataset, e.name AS expectation,
       CAST(sum(e.passed_records) AS BIGINT) AS passed, CAST(sum(e.failed_records) AS BIGINT) AS failed,
       CAST(count(DISTINCT update_id) AS BIGINT) AS updates
FROM (SELECT CAST(timezone('UTC', timestamp) AS DATE) AS date, origin.update_id AS update_id, {_EXPECTATIONS}
      FROM pipeline_log WHERE event_type = 'flow_progress')
GROUP BY 1, 2, 3
"""

FLOW_FAILURES_SQL = """
SELECT origin.pipeline_name AS pipeline_name, origin.update_id AS update_id,
       origin.flow_name AS flow_name, timestamp AS failed_at,
       json_extract_string(error, '$.exceptions[0].class_name') AS error_class,
       json_extract_string(error, '$.exceptions[0].message') AS error_message
FROM pipeline_log
WHERE event_type = 'flow_progress' AND json_extract_string(details, '$.flow_progress.status') = 'FAILED'
"""

DATASET_FRESHNESS_SQL = """
SELECT dataset_name, last_completed_at, last_rows,
       epoch_us((SELECT max(timestamp) FROM pipeline_log) - last_completed_at) / 3600e6 AS lag_hours
FROM (
  SELECT origin.dataset_name AS dataset_name, timestamp AS last_completed_at,
         TRY_CAST(json_extract_string(details, '$.flow_progress.metrics.num_output_rows') AS BIGINT) AS last_rows,
         row_number() OVER (PARTITION BY origin.dataset_name ORDER BY timestamp DESC, id DESC) AS rn
  FROM pipeline_log
  WHERE event_type = 'flow_progress' AND json_extract_string(details, '$.flow_progress.status') = 'COMPLETED')
WHERE rn = 1
"""

LATEST_LINEAGE_SQL = f"""
SELECT origin.pipeline_id AS pipeline_id,
       json_extract_string(details, '$.flow_definition.output_dataset') AS output_dataset,
       CAST(json_extract(details, '$.flow_definition.input_datasets') AS VARCHAR) AS input_datasets
FROM pipeline_log
WHERE event_type = 'flow_definition' AND (origin.pipeline_id, origin.update_id) IN ({_LATEST})
"""

UPDATE_PROGRESS_EVENTS_SQL = f"""
SELECT * FROM pipeline_log
WHERE event_type = 'update_progress' AND origin.update_id = (
  SELECT update_id FROM ({LATEST_UPDATE_SQL}) WHERE pipeline_name = 'tracking_events'
  ORDER BY created_at DESC, update_id DESC LIMIT 1)
"""

LOAD_HISTORY_SQL = """
SELECT update_id, written_at, rows_written,
       CAST(row_number() OVER (ORDER BY written_at, update_id) AS BIGINT) AS version
FROM (SELECT origin.update_id AS update_id, timestamp AS written_at,
             TRY_CAST(json_extract_string(details, '$.flow_progress.metrics.num_output_rows') AS BIGINT) AS rows_written
      FROM pipeline_log
      WHERE event_type = 'flow_progress' AND origin.dataset_name = 'tracking_bronze'
        AND json_extract_string(details, '$.flow_progress.status') = 'COMPLETED')
"""

EXPECTATION_HISTORY_SQL = f"""
WITH sums AS (
  SELECT update_id, e.dataset AS dataset, e.name AS expectation,
         CAST(sum(e.passed_records) AS BIGINT) AS passed, CAST(sum(e.failed_records) AS BIGINT) AS failed
  FROM (SELECT origin.update_id AS update_id, {_EXPECTATIONS} FROM pipeline_log WHERE event_type = 'flow_progress')
  GROUP BY 1, 2, 3),
created AS (
  SELECT origin.update_id AS update_id, min(timestamp) AS created_at
  FROM pipeline_log WHERE event_type = 'create_update' GROUP BY 1)
SELECT s.update_id, c.created_at, dataset, expectation, passed, failed,
       CASE WHEN passed + failed <> 0 THEN failed / (passed + failed) END AS failed_share
FROM sums s LEFT JOIN created c ON s.update_id = c.update_id
"""

UPDATE_DURATIONS_SQL = """
WITH ends AS (
  SELECT update_id, state, ended_at FROM (
    SELECT origin.update_id AS update_id, json_extract_string(details, '$.update_progress.state') AS state,
           timestamp AS ended_at,
           row_number() OVER (PARTITION BY origin.update_id ORDER BY timestamp DESC, id DESC) AS rn
    FROM pipeline_log
    WHERE event_type = 'update_progress'
      AND json_extract_string(details, '$.update_progress.state') IN ('COMPLETED', 'FAILED', 'CANCELED'))
  WHERE rn = 1)
SELECT origin.pipeline_id AS pipeline_id, origin.update_id AS update_id, timestamp AS created_at,
       e.state AS final_state, e.ended_at,
       epoch_us(e.ended_at - timestamp) / 1e6 AS duration_seconds
FROM pipeline_log p LEFT JOIN ends e ON p.origin.update_id = e.update_id
WHERE p.event_type = 'create_update'
"""

FLOW_THROUGHPUT_SQL = """
WITH progress AS (
  SELECT origin.update_id AS update_id, origin.flow_name AS flow_name, timestamp, id,
         json_extract_string(details, '$.flow_progress.status') AS status,
         TRY_CAST(json_extract_string(details, '$.flow_progress.metrics.num_output_rows') AS BIGINT) AS rows
  FROM pipeline_log WHERE event_type = 'flow_progress'),
done AS (
  SELECT update_id, flow_name, rows, timestamp AS completed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY update_id, flow_name ORDER BY timestamp DESC, id DESC) AS rn
    FROM progress WHERE status = 'COMPLETED') WHERE rn = 1),
starts AS (SELECT update_id, flow_name, min(timestamp) AS started_at FROM progress GROUP BY 1, 2)
SELECT d.update_id, d.flow_name, rows, started_at, completed_at,
       epoch_us(completed_at - started_at) / 1e6 AS seconds,
       CASE WHEN epoch_us(completed_at - started_at) <> 0
            THEN rows / (epoch_us(completed_at - started_at) / 1e6) END AS rows_per_second
FROM done d JOIN starts s ON d.update_id IS NOT DISTINCT FROM s.update_id
                          AND d.flow_name IS NOT DISTINCT FROM s.flow_name
"""

_OBJECT_LINES = f"FROM ({_OBJECTS})"

CORRUPT_LINES_SQL = f"""
SELECT file_path, line_no, line, CAST(length(line) AS INTEGER) AS line_length
FROM tracking_lines
WHERE regexp_replace(line, '\\s', '', 'g') <> ''
  AND (file_path, line_no) NOT IN (SELECT (file_path, line_no) FROM ({_OBJECTS}))
"""

STRING_SCHEMA_SQL = f"""
SELECT field_name, 'string' AS data_type, CAST(count(*) AS BIGINT) AS lines_with_field
FROM (SELECT DISTINCT file_path, line_no, unnest(json_keys(line)) AS field_name {_OBJECT_LINES})
GROUP BY field_name
"""

PAYING_FLAG_SQL = f"""
SELECT paying,
       CASE WHEN lower(regexp_replace(paying, '^\\s+|\\s+$', '', 'g')) IN ('t', 'true', 'y', 'yes', '1') THEN true
            WHEN lower(regexp_replace(paying, '^\\s+|\\s+$', '', 'g')) IN ('f', 'false', 'n', 'no', '0') THEN false
       END AS is_paying,
       CAST(count(*) AS BIGINT) AS lines
FROM (SELECT json_extract_string(line, '$.paying') AS paying {_OBJECT_LINES})
GROUP BY paying
"""

HOUSE_ID_SQL = f"""
SELECT json_extract_string(line, '$.event_properties.house_id') AS ep_house_id, CAST(count(*) AS BIGINT) AS lines
{_OBJECT_LINES}
GROUP BY 1
"""

UTM_ATTRIBUTION_SQL = f"""
SELECT entrance_uri,
       coalesce(nullif(regexp_extract(entrance_uri, 'utm_source=([^&|$]+)', 1), ''), 'direct') AS up_utm_source,
       coalesce(nullif(regexp_extract(entrance_uri, 'utm_medium=([^&|$]+)', 1), ''), 'direct') AS up_utm_medium,
       coalesce(nullif(regexp_extract(entrance_uri, 'utm_campaign=([^&|$]+)', 1), ''), 'direct') AS up_utm_campaign,
       coalesce(nullif(regexp_extract(entrance_uri, 'utm_content=([^&|$]+)', 1), ''), 'direct') AS up_utm_content,
       coalesce(nullif(regexp_extract(entrance_uri, 'utm_term=([^&|$]+)', 1), ''), 'direct') AS up_utm_term
FROM (SELECT DISTINCT json_extract_string(line, '$.user_properties.entrance_uri') AS entrance_uri {_OBJECT_LINES})
"""

_NON_BLANK = "regexp_replace(line, '\\s', '', 'g') <> ''"

EXPECT_OR_DROP_UUID_SQL = f"""
SELECT 'valid_uuid' AS rule, CAST(count(*) AS BIGINT) AS input_rows, CAST(count(uuid) AS BIGINT) AS passed,
       CAST(count(*) - count(uuid) AS BIGINT) AS failed, CAST(count(uuid) AS BIGINT) AS written
FROM tracking_lines l
LEFT JOIN (SELECT file_path, line_no, json_extract_string(line, '$.uuid') AS uuid FROM ({_OBJECTS})) o
  USING (file_path, line_no)
WHERE {_NON_BLANK}
"""

# Date-time text: yyyy-MM-dd, space or T, HH:mm:ss, up to six fraction digits, optional zone.
_TS_PATTERN = r"^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?\s*$"


def _timestamp(text: str) -> str:
    """DuckDB expression parsing `text` by the rule above into an instant (UTC when no zone)."""
    day = f"regexp_extract({text}, '{_TS_PATTERN}', 1)"
    clock = f"regexp_extract({text}, '{_TS_PATTERN}', 2)"
    zone = f"regexp_extract({text}, '{_TS_PATTERN}', 4)"
    return (f"CASE WHEN {day} <> '' AND NOT starts_with({day}, '0000') THEN "
            f"TRY_CAST({day} || ' ' || {clock} || CASE WHEN {zone} IN ('', 'Z') THEN '+00:00' ELSE {zone} END "
            f"AS TIMESTAMPTZ) END")


EVENT_DATES_SQL = f"""
SELECT CAST(timezone('UTC', ts) AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT {_timestamp("json_extract_string(line, '$.event_time')")} AS ts FROM ({_OBJECTS}))
GROUP BY 1
"""

DIALER_CAMPAIGN_CUSTOMER_LATEST_SQL = """
WITH lines AS (
  SELECT file_path, line_no, line FROM (
    SELECT file_path, line_no, CASE WHEN json_valid(line) THEN line END AS line FROM dialer_activity_lines
    WHERE regexp_extract(file_path, 'exports/dialer/([^/]+)/', 1) = 'CampaignCustomer')
  WHERE json_type(line) = 'OBJECT'),
rows AS (
  SELECT TRY_CAST(json_extract(line, '$.CampaignCustomerId') AS BIGINT) AS id,
         TRY_CAST(json_extract(line, '$.CampaignId') AS BIGINT) AS campaign_id,
         TRY_CAST(json_extract(line, '$.CustomerId') AS BIGINT) AS customer_id,
         TRY_CAST(json_extract(line, '$.StatusId') AS BIGINT) AS status_id,
         TRY_CAST(json_extract(line, '$.Priority') AS BIGINT) AS priority,
         TRY_CAST(json_extract_string(line, '$.UpdatedAt') AS TIMESTAMP) AS updated_at, file_path, line_no
  FROM lines)
SELECT id AS campaign_customer_id, campaign_id, customer_id, status_id, priority, updated_at, versions FROM (
  SELECT *, CAST(count(*) OVER (PARTITION BY id) AS BIGINT) AS versions,
         row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, file_path DESC, line_no DESC) AS rn
  FROM rows WHERE id IS NOT NULL)
WHERE rn = 1
"""

_EXPORT = r"^(.*/)?([^/_]+)_(\d{4}-\d{2}-\d{2})_(\d{2})#[^/]*$"

HOURLY_FILE_ARRIVALS_SQL = f"""
WITH f AS (
  SELECT file_path, modified_at, regexp_extract(file_path, '{_EXPORT}', 2) AS app,
         CAST(regexp_extract(file_path, '{_EXPORT}', 3) || ' ' || regexp_extract(file_path, '{_EXPORT}', 4)
              || ':00:00+00:00' AS TIMESTAMPTZ) AS export_hour
  FROM landing_files WHERE regexp_matches(file_path, '{_EXPORT}')),
l AS (SELECT file_path, count(*) AS n FROM tracking_lines WHERE {_NON_BLANK} GROUP BY 1),
h AS (SELECT app, export_hour, count(*) AS files, coalesce(sum(n), 0) AS lines, max(modified_at) AS last_arrival
      FROM f LEFT JOIN l USING (file_path) GROUP BY 1, 2),
s AS (SELECT app, unnest(generate_series(min(export_hour), max(export_hour), INTERVAL 1 HOUR)) AS export_hour
      FROM f GROUP BY app)
SELECT s.app, s.export_hour, CAST(coalesce(files, 0) AS BIGINT) AS files, CAST(coalesce(lines, 0) AS BIGINT) AS lines,
       last_arrival, epoch_us(last_arrival - (s.export_hour + INTERVAL 1 HOUR)) / 60e6 AS delay_minutes
FROM s LEFT JOIN h ON s.app = h.app AND s.export_hour = h.export_hour
"""

_TIME_FIELDS = ["server_received_time", "event_time", "server_upload_time", "user_creation_time",
                "client_event_time", "client_upload_time", "processed_time"]


def _utm(param: str) -> str:
    return (f"coalesce(nullif(regexp_extract(json_extract_string(line, '$.user_properties.entrance_uri'), "
            f"'utm_{param}=([^&|$]+)', 1), ''), 'direct')")


# The clean columns the reports use, one row per JSON-object line.
_CLEAN = f"""
SELECT json_extract_string(line, '$.app') AS id_app, json_extract_string(line, '$.uuid') AS uuid,
       json_extract_string(line, '$.device_id') AS id_device, json_extract_string(line, '$.user_id') AS id_user,
       json_extract_string(line, '$.session_id') AS id_session, json_extract_string(line, '$.event_type') AS event_type,
       json_extract_string(line, '$.country') AS country, json_extract_string(line, '$.platform') AS platform,
       json_extract_string(line, '$.event_properties.house_id') AS ep_house_id,
       CASE WHEN lower(regexp_replace(json_extract_string(line, '$.paying'), '^\\s+|\\s+$', '', 'g'))
                 IN ('t', 'true', 'y', 'yes', '1') THEN true
            WHEN lower(regexp_replace(json_extract_string(line, '$.paying'), '^\\s+|\\s+$', '', 'g'))
                 IN ('f', 'false', 'n', 'no', '0') THEN false END AS is_paying,
       {_utm("source")} AS up_utm_source, {_utm("medium")} AS up_utm_medium, {_utm("campaign")} AS up_utm_campaign,
       {_timestamp("json_extract_string(line, '$.event_time')")} AS ts_event,
       {_timestamp("json_extract_string(line, '$.server_upload_time')")} AS ts_server_uploaded
FROM ({_OBJECTS})
"""
_CLEAN_TABLE = f"SELECT * FROM ({_CLEAN}) WHERE uuid IS NOT NULL"
_DAY = "CAST(timezone('UTC', ts_event) AS DATE)"

EVENT_TIMESTAMPS_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS field_name, CAST(count(t) AS BIGINT) AS text_rows, CAST(count(ts) AS BIGINT) AS parsed_rows,
           min(ts) AS min_ts, max(ts) AS max_ts
    FROM (SELECT json_extract_string(line, '$.{f}') AS t,
                 {_timestamp(f"json_extract_string(line, '$.{f}')")} AS ts FROM ({_OBJECTS}))"""
    for f in _TIME_FIELDS)

BAD_TIMESTAMP_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT id_app, '{f}' AS field_name, CAST(count(*) AS BIGINT) AS rows,
           CAST(count(*) - count(t) AS BIGINT) AS null_text,
           CAST(count(t) - count(ts) AS BIGINT) AS bad_text, (count(t) - count(ts)) / count(*) AS bad_share
    FROM (SELECT json_extract_string(line, '$.app') AS id_app, json_extract_string(line, '$.{f}') AS t,
                 {_timestamp(f"json_extract_string(line, '$.{f}')")} AS ts FROM ({_OBJECTS}))
    GROUP BY id_app"""
    for f in _TIME_FIELDS)

AVG_DAILY_ROWS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS days, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_in_days,
       avg(n) AS avg_rows_per_day
FROM (SELECT {_DAY} AS d, count(*) AS n FROM ({_CLEAN_TABLE}) WHERE ts_event IS NOT NULL GROUP BY 1)
"""

DAILY_EVENTS_BY_SLICE_SQL = f"""
SELECT {_DAY} AS event_date, id_app, event_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT uuid) AS BIGINT) AS distinct_events
FROM ({_CLEAN}) GROUP BY 1, 2, 3
"""

SLICE_VOLUME_WATCH_SQL = f"""
WITH received AS (
  SELECT id_app, event_type, CAST(timezone('UTC', ts_server_uploaded) AS DATE) AS day, count(DISTINCT uuid) AS events
  FROM ({_CLEAN_TABLE})
  WHERE id_app IS NOT NULL AND event_type IS NOT NULL AND ts_server_uploaded IS NOT NULL GROUP BY 1, 2, 3),
daily AS (
  SELECT pair.id_app, pair.event_type, calendar.day, coalesce(received.events, 0) AS events
  FROM (SELECT id_app, event_type, min(day) AS first FROM received GROUP BY 1, 2) pair
  JOIN (SELECT DISTINCT day FROM received) calendar ON calendar.day >= pair.first
  LEFT JOIN received ON received.id_app = pair.id_app AND received.event_type = pair.event_type
                    AND received.day = calendar.day)
SELECT id_app, event_type, day AS upload_date, CAST(events AS BIGINT) AS events, expected,
       events / nullif(expected, 0) AS ratio
FROM (SELECT *, median(events) OVER (PARTITION BY id_app, event_type ORDER BY day
                                     ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS expected FROM daily)
"""

LATE_EVENTS_REPORT_SQL = f"""
SELECT id_app, CAST(timezone('UTC', ts_server_uploaded) AS DATE) AS upload_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE late_s > 3600) AS BIGINT) AS late_1h,
       CAST(count(*) FILTER (WHERE late_s > 86400) AS BIGINT) AS late_1d, max(late_s) / 3600 AS max_lateness_hours
FROM (SELECT *, epoch_us(ts_server_uploaded - ts_event) / 1e6 AS late_s FROM ({_CLEAN_TABLE})
      WHERE ts_event IS NOT NULL AND ts_server_uploaded IS NOT NULL)
GROUP BY 1, 2
"""

UTM_CAMPAIGN_REPORT_SQL = f"""
SELECT id_app, up_utm_source, up_utm_medium, up_utm_campaign, CAST(count(DISTINCT uuid) AS BIGINT) AS events,
       CAST(count(DISTINCT id_device) AS BIGINT) AS devices
FROM ({_CLEAN_TABLE}) GROUP BY 1, 2, 3, 4
"""

DEVICE_ACTIVITY_SQL = f"""
SELECT id_device, CAST(count(DISTINCT uuid) AS BIGINT) AS events, min(ts_event) AS first_event,
       max(ts_event) AS last_event, CAST(count(DISTINCT id_app) AS BIGINT) AS apps,
       CAST(count(DISTINCT id_user) AS BIGINT) AS users,
       count(DISTINCT uuid) / (SELECT count(DISTINCT uuid) FROM ({_CLEAN_TABLE})) AS event_share
FROM ({_CLEAN_TABLE}) WHERE id_device IS NOT NULL GROUP BY 1
"""

SESSION_SUMMARY_SQL = f"""
SELECT id_device, id_session, CAST(count(DISTINCT uuid) AS BIGINT) AS events, min(ts_event) AS started_at,
       max(ts_event) AS ended_at, epoch_us(max(ts_event) - min(ts_event)) / 1e6 AS duration_seconds,
       CAST(count(DISTINCT event_type) AS BIGINT) AS event_types
FROM ({_CLEAN_TABLE}) WHERE id_device IS NOT NULL AND id_session IS NOT NULL AND id_session <> '-1'
GROUP BY 1, 2
"""

PAYING_USERS_DAILY_SQL = f"""
SELECT {_DAY} AS event_date, id_app, CAST(count(DISTINCT id_user) AS BIGINT) AS active_users,
       CAST(count(DISTINCT id_user) FILTER (WHERE is_paying) AS BIGINT) AS paying_users
FROM ({_CLEAN_TABLE}) WHERE id_user IS NOT NULL GROUP BY 1, 2
"""

HOUSE_VIEWS_DAILY_SQL = f"""
SELECT {_DAY} AS event_date, ep_house_id, CAST(count(DISTINCT uuid) AS BIGINT) AS views,
       CAST(count(DISTINCT id_device) AS BIGINT) AS viewers
FROM ({_CLEAN_TABLE}) WHERE event_type = 'listing_page_viewed' AND ep_house_id IS NOT NULL GROUP BY 1, 2
"""

FIRST_TOUCH_ATTRIBUTION_SQL = f"""
SELECT id_user, ts_event AS first_event_at, up_utm_source, up_utm_medium, up_utm_campaign FROM (
  SELECT *, row_number() OVER (PARTITION BY id_user ORDER BY ts_event, uuid) AS rn
  FROM ({_CLEAN_TABLE}) WHERE id_user IS NOT NULL AND ts_event IS NOT NULL)
WHERE rn = 1
"""

EVENTS_BY_COUNTRY_PLATFORM_SQL = f"""
SELECT {_DAY} AS event_date, country, platform, CAST(count(DISTINCT uuid) AS BIGINT) AS events,
       CAST(count(DISTINCT id_device) AS BIGINT) AS devices
FROM ({_CLEAN_TABLE}) GROUP BY 1, 2, 3
"""

DUPLICATE_EVENTS_REPORT_SQL = f"""
WITH l AS (
  SELECT t.file_path, t.line_no, f.modified_at AS arrived_at, o.line IS NOT NULL AS ok,
         json_extract_string(o.line, '$.uuid') AS uuid
  FROM tracking_lines t JOIN landing_files f USING (file_path)
  LEFT JOIN ({_OBJECTS}) o ON o.file_path = t.file_path AND o.line_no = t.line_no
  WHERE regexp_replace(t.line, '\\s', '', 'g') <> ''),
firsts AS (SELECT uuid, arg_min(file_path, (arrived_at, file_path, line_no)) AS ff,
                  arg_min(line_no, (arrived_at, file_path, line_no)) AS fl
           FROM l WHERE ok AND uuid IS NOT NULL GROUP BY uuid),
k AS (SELECT l.*, CASE WHEN NOT ok THEN 'bad' WHEN l.uuid IS NULL THEN 'null_uuid'
                       WHEN ff <> file_path THEN 'seen_before' WHEN fl <> line_no THEN 'repeat'
                       ELSE 'new' END AS kind
      FROM l LEFT JOIN firsts USING (uuid))
SELECT file_path, max(arrived_at) AS arrived_at, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE kind = 'bad') AS BIGINT) AS bad_lines,
       CAST(count(*) FILTER (WHERE kind = 'null_uuid') AS BIGINT) AS null_uuid_lines,
       CAST(count(*) FILTER (WHERE kind = 'seen_before') AS BIGINT) AS seen_before,
       CAST(count(*) FILTER (WHERE kind = 'repeat') AS BIGINT) AS repeats_in_file,
       CAST(count(*) FILTER (WHERE kind = 'new') AS BIGINT) AS new_events
FROM k GROUP BY file_path
"""

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH keys AS (
  SELECT DISTINCT o.file_path, o.line_no, f.modified_at, unnest(json_keys(o.line)) AS field_name
  FROM ({_OBJECTS}) o JOIN landing_files f USING (file_path))
SELECT field_name, arg_min(file_path, (modified_at, file_path)) AS first_file, min(modified_at) AS first_seen_at,
       CAST(count(DISTINCT file_path) AS BIGINT) AS files_with_field, CAST(count(*) AS BIGINT) AS lines_with_field,
       count(*) / (SELECT count(*) FROM ({_OBJECTS})) AS line_share
FROM keys GROUP BY field_name
"""

EXPECT_WARN_RULES_SQL = f"""
WITH c AS (SELECT uuid, ts_event, TRY_CAST(json_extract_string(line, '$.session_id') AS BIGINT) AS session
           FROM (SELECT line, json_extract_string(line, '$.uuid') AS uuid,
                        {_timestamp("json_extract_string(line, '$.event_time')")} AS ts_event FROM ({_OBJECTS})))
SELECT 'valid_uuid' AS rule, CAST(count(uuid) AS BIGINT) AS passed, CAST(count(*) - count(uuid) AS BIGINT) AS failed,
       CAST(count(*) AS BIGINT) AS written FROM c
UNION ALL
SELECT 'valid_event_time', CAST(count(ts_event) AS BIGINT), CAST(count(*) - count(ts_event) AS BIGINT),
       CAST(count(*) AS BIGINT) FROM c
UNION ALL
SELECT 'valid_session', CAST(count(*) FILTER (WHERE session > 0) AS BIGINT),
       CAST(count(*) - count(*) FILTER (WHERE session > 0) AS BIGINT), CAST(count(*) AS BIGINT) FROM c
"""

SESSION_FUNNEL_SQL = f"""
WITH s AS (
  SELECT id_app, id_device, id_session, min(ts_event) AS start,
         min(ts_event) FILTER (WHERE event_type = 'home_page_viewed') AS s0,
         min(ts_event) FILTER (WHERE event_type = 'listing_page_viewed') AS s1,
         min(ts_event) FILTER (WHERE event_type = 'visit_scheduled') AS s2
  FROM ({_CLEAN_TABLE}) WHERE id_device IS NOT NULL AND id_session IS NOT NULL AND id_session <> '-1'
  GROUP BY 1, 2, 3)
SELECT id_app, CAST(timezone('UTC', start) AS DATE) AS session_date, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE s0 IS NOT NULL) AS BIGINT) AS step1_home_page_viewed,
       CAST(count(*) FILTER (WHERE s0 IS NOT NULL AND s1 >= s0) AS BIGINT) AS step2_listing_page_viewed,
       CAST(count(*) FILTER (WHERE s0 IS NOT NULL AND s1 >= s0 AND s2 >= s1) AS BIGINT) AS step3_visit_scheduled
FROM s GROUP BY 1, 2
"""

def _dialer_rows(folder: str) -> str:
    """JSON-object lines of one call-centre export folder."""
    return f"""
    SELECT file_path, line_no, line FROM (
      SELECT file_path, line_no, CASE WHEN json_valid(line) THEN line END AS line
      FROM (SELECT * FROM dialer_activity_lines UNION ALL SELECT * FROM dialer_reference_lines)
      WHERE regexp_extract(file_path, 'exports/dialer/([^/]+)/', 1) = '{folder}')
    WHERE json_type(line) = 'OBJECT'"""


DIALER_ATTEMPTS_BY_CAMPAIGN_DAY_SQL = f"""
WITH a AS (
  SELECT TRY_CAST(json_extract(line, '$.AttemptId') AS BIGINT) AS attempt_id,
         any_value(TRY_CAST(json_extract(line, '$.CampaignId') AS BIGINT)) AS campaign_id,
         any_value(json_extract_string(line, '$.CallStart')) AS call_start,
         any_value(json_extract_string(line, '$.IsAnswered')) AS answered,
         any_value(TRY_CAST(replace(json_extract_string(line, '$.TalkSeconds'), ',', '.') AS DOUBLE)) AS talk
  FROM ({_dialer_rows("AttemptsRawData")}) GROUP BY 1 HAVING attempt_id IS NOT NULL),
c AS (SELECT TRY_CAST(json_extract(line, '$.CampaignId') AS BIGINT) AS campaign_id,
             any_value(json_extract_string(line, '$.Name')) AS campaign_name
      FROM ({_dialer_rows("Campaign")}) GROUP BY 1)
SELECT CAST(timezone('UTC', {_timestamp("call_start")}) AS DATE) AS call_date, a.campaign_id, c.campaign_name,
       CAST(count(*) AS BIGINT) AS attempts, CAST(count(*) FILTER (WHERE lower(answered) = 'true') AS BIGINT) AS answered,
       sum(talk) AS talk_seconds, count(*) FILTER (WHERE lower(answered) = 'true') / count(*) AS answer_rate
FROM a LEFT JOIN c ON a.campaign_id = c.campaign_id
GROUP BY 1, 2, 3
"""

CAMPAIGN_CONVERSION_SQL = f"""
WITH u AS (
  SELECT id_user, arg_min(up_utm_source, (ts_event, uuid)) AS s, arg_min(up_utm_medium, (ts_event, uuid)) AS m,
         min(ts_event) AS first_at, min(ts_event) FILTER (WHERE event_type = 'visit_scheduled') AS goal_at
  FROM ({_CLEAN_TABLE}) WHERE id_user IS NOT NULL AND ts_event IS NOT NULL GROUP BY id_user)
SELECT s AS up_utm_source, m AS up_utm_medium, CAST(count(*) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE goal_at <= first_at + INTERVAL 7 DAY) AS BIGINT) AS converted,
       count(*) FILTER (WHERE goal_at <= first_at + INTERVAL 7 DAY) / count(*) AS conversion_rate
FROM u GROUP BY 1, 2
"""

def _num(expr: str) -> str:
    return f"TRY_CAST(replace({expr}, ',', '.') AS DOUBLE)"


_STATES = f"""
SELECT TRY_CAST(json_extract(line, '$.AgentStateId') AS BIGINT) AS state_id,
       any_value(TRY_CAST(json_extract(line, '$.AgentId') AS BIGINT)) AS agent_id,
       any_value(TRY_CAST(json_extract(line, '$.StatusId') AS BIGINT)) AS status_id,
       any_value(json_extract_string(line, '$.StateStart')) AS state_start,
       any_value({_num("json_extract_string(line, '$.DurationSeconds')")}) AS seconds
FROM ({_dialer_rows("AgentStateRawData")}) GROUP BY 1 HAVING state_id IS NOT NULL
"""

DIALER_AGENT_OCCUPANCY_SQL = f"""
WITH per AS (
  SELECT CAST(timezone('UTC', {_timestamp("state_start")}) AS DATE) AS state_date, agent_id, status_id,
         CAST(count(*) AS BIGINT) AS states, sum(seconds) AS seconds
  FROM ({_STATES}) GROUP BY 1, 2, 3),
names AS (
  SELECT TRY_CAST(json_extract(line, '$.Id') AS BIGINT) AS id,
         arg_max(json_extract_string(line, '$.Description'), (file_path, line_no)) AS status
  FROM ({_dialer_rows("Info_AgentStatus")}) GROUP BY 1)
SELECT state_date, agent_id, status_id, status, states, seconds,
       seconds / sum(seconds) OVER (PARTITION BY state_date, agent_id) AS day_share
FROM per LEFT JOIN names ON per.status_id = names.id
"""

DIALER_AGENT_LOGGED_TIME_SQL = f"""
WITH logins AS (
  SELECT TRY_CAST(json_extract(line, '$.LoginId') AS BIGINT) AS login_id,
         any_value(TRY_CAST(json_extract(line, '$.AgentId') AS BIGINT)) AS agent_id,
         any_value(json_extract_string(line, '$.LoginTime')) AS login_time,
         any_value(json_extract_string(line, '$.LogoutTime')) AS logout_time
  FROM ({_dialer_rows("LoginRawData")}) GROUP BY 1 HAVING login_id IS NOT NULL),
logged AS (
  SELECT CAST(timezone('UTC', {_timestamp("login_time")}) AS DATE) AS day, agent_id, count(*) AS logins,
         sum(epoch_us({_timestamp("logout_time")} - {_timestamp("login_time")}) / 1e6) AS logged_seconds
  FROM logins GROUP BY 1, 2),
states AS (
  SELECT CAST(timezone('UTC', {_timestamp("state_start")}) AS DATE) AS day, agent_id, sum(seconds) AS state_seconds
  FROM ({_STATES}) GROUP BY 1, 2)
SELECT coalesce(l.day, s.day) AS login_date, coalesce(l.agent_id, s.agent_id) AS agent_id,
       CAST(coalesce(logins, 0) AS BIGINT) AS logins, coalesce(logged_seconds, 0.0) AS logged_seconds,
       coalesce(state_seconds, 0.0) AS state_seconds,
       coalesce(logged_seconds, 0.0) - coalesce(state_seconds, 0.0) AS unaccounted_seconds
FROM logged l FULL JOIN states s ON l.day IS NOT DISTINCT FROM s.day AND l.agent_id IS NOT DISTINCT FROM s.agent_id
"""

DIALER_BILLING_VS_TALK_SQL = f"""
WITH a AS (
  SELECT TRY_CAST(json_extract(line, '$.AttemptId') AS BIGINT) AS attempt_id,
         any_value(TRY_CAST(json_extract(line, '$.CampaignId') AS BIGINT)) AS campaign_id,
         any_value(json_extract_string(line, '$.CallStart')) AS call_start,
         any_value({_num("json_extract_string(line, '$.TalkSeconds')")}) AS talk
  FROM ({_dialer_rows("AttemptsRawData")}) GROUP BY 1 HAVING attempt_id IS NOT NULL),
one_bill AS (
  SELECT TRY_CAST(json_extract(line, '$.CallId') AS BIGINT) AS call_id,
         any_value(TRY_CAST(json_extract(line, '$.AttemptId') AS BIGINT)) AS attempt_id,
         any_value({_num("json_extract_string(line, '$.BilledSeconds')")}) AS billed,
         any_value({_num("json_extract_string(line, '$.Cost')")}) AS cost,
         any_value(TRY_CAST(json_extract_string(line, '$.CallDate') AS DATE)) AS bill_date
  FROM ({_dialer_rows("PbxBillingData")}) GROUP BY 1 HAVING call_id IS NOT NULL),
b AS (SELECT attempt_id, sum(billed) AS billed, sum(cost) AS cost, min(bill_date) AS bill_date
      FROM one_bill WHERE attempt_id IS NOT NULL GROUP BY 1),
j AS (
  SELECT coalesce(CAST(timezone('UTC', {_timestamp("a.call_start")}) AS DATE), b.bill_date) AS call_date,
         a.campaign_id, a.attempt_id IS NOT NULL AS has_attempt, b.attempt_id IS NOT NULL AS has_bill,
         talk, billed, cost
  FROM a FULL JOIN b ON a.attempt_id = b.attempt_id)
SELECT call_date, campaign_id, CAST(count(*) FILTER (WHERE has_attempt) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE has_attempt AND has_bill) AS BIGINT) AS billed_attempts,
       sum(talk) AS talk_seconds, sum(billed) AS billed_seconds, sum(cost) AS cost,
       CAST(count(*) FILTER (WHERE NOT has_attempt) AS BIGINT) AS bills_without_attempt
FROM j GROUP BY 1, 2
"""

LOG_SNAPSHOT_TABLE_SQL = """
SELECT * FROM pipeline_log
"""

REFERENCE_SQL = {
    "row_count": ROW_COUNT_SQL,
    "distinct_events_by_app": DISTINCT_EVENTS_BY_APP_SQL,
    "partition_pairs": PARTITION_PAIRS_SQL,
    "top_event_types_by_app": TOP_EVENT_TYPES_BY_APP_SQL,
    "latest_update": LATEST_UPDATE_SQL,
    "run_log_events_of_type": RUN_LOG_EVENTS_OF_TYPE_SQL,
    "flow_daily_metrics": FLOW_DAILY_METRICS_SQL,
    "user_action_audit": USER_ACTION_AUDIT_SQL,
    "expectation_report": EXPECTATION_REPORT_SQL,
    "dropped_rows_by_rule_daily": DROPPED_ROWS_BY_RULE_DAILY_SQL,
    "flow_failures": FLOW_FAILURES_SQL,
    "dataset_freshness": DATASET_FRESHNESS_SQL,
    "latest_lineage": LATEST_LINEAGE_SQL,
    "update_progress_events": UPDATE_PROGRESS_EVENTS_SQL,
    "load_history": LOAD_HISTORY_SQL,
    "expectation_history": EXPECTATION_HISTORY_SQL,
    "update_durations": UPDATE_DURATIONS_SQL,
    "flow_throughput": FLOW_THROUGHPUT_SQL,
    "corrupt_lines_quarantine": CORRUPT_LINES_SQL,
    "infer_string_schema": STRING_SCHEMA_SQL,
    "paying_flag": PAYING_FLAG_SQL,
    "house_id_property": HOUSE_ID_SQL,
    "utm_attribution": UTM_ATTRIBUTION_SQL,
    "expect_or_drop_uuid": EXPECT_OR_DROP_UUID_SQL,
    "event_dates": EVENT_DATES_SQL,
    "hourly_file_arrivals": HOURLY_FILE_ARRIVALS_SQL,
    "event_timestamps": EVENT_TIMESTAMPS_SQL,
    "bad_timestamp_report": BAD_TIMESTAMP_REPORT_SQL,
    "avg_daily_rows": AVG_DAILY_ROWS_SQL,
    "daily_events_by_slice": DAILY_EVENTS_BY_SLICE_SQL,
    "slice_volume_watch": SLICE_VOLUME_WATCH_SQL,
    "late_events_report": LATE_EVENTS_REPORT_SQL,
    "utm_campaign_report": UTM_CAMPAIGN_REPORT_SQL,
    "device_activity": DEVICE_ACTIVITY_SQL,
    "session_summary": SESSION_SUMMARY_SQL,
    "paying_users_daily": PAYING_USERS_DAILY_SQL,
    "house_views_daily": HOUSE_VIEWS_DAILY_SQL,
    "first_touch_attribution": FIRST_TOUCH_ATTRIBUTION_SQL,
    "events_by_country_platform": EVENTS_BY_COUNTRY_PLATFORM_SQL,
    "duplicate_events_report": DUPLICATE_EVENTS_REPORT_SQL,
    "schema_drift_report": SCHEMA_DRIFT_REPORT_SQL,
    "expect_warn_rules": EXPECT_WARN_RULES_SQL,
    "session_funnel": SESSION_FUNNEL_SQL,
    "campaign_conversion": CAMPAIGN_CONVERSION_SQL,
    "log_snapshot_table": LOG_SNAPSHOT_TABLE_SQL,
}
