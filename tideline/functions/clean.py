"""The clean ("silver") form of a raw tracking event and its scalar rules.

A raw event has 47 text fields. The clean form renames ids, parses seven time fields,
turns the paying flag into a boolean, reads the house id from the event properties and the
campaign (UTM) parameters from the visitor's entrance URL: 53 columns in a fixed order.

`clean_columns` builds only the columns asked for, and `raw_fields_for` names the raw
fields those need, so a report that uses four clean columns parses four JSON fields.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 47 raw tracking fields, in the order of the clean table.
RAW_FIELDS = [
    "amplitude_id", "amplitude_attribution_ids", "user_id", "device_id", "event_id", "app",
    "uuid", "adid", "session_id", "$schema", "$insert_id", "idfa", "event_type",
    "amplitude_event_type", "city", "country", "data", "device_brand", "device_carrier",
    "device_family", "device_manufacturer", "device_model", "device_type", "dma",
    "ip_address", "location_lat", "location_lng", "os_name", "os_version", "platform",
    "library", "region", "start_version", "language", "version_name", "sample_rate",
    "event_properties", "user_properties", "paying", "is_attribution_event",
    "server_received_time", "event_time", "server_upload_time", "user_creation_time",
    "client_event_time", "client_upload_time", "processed_time",
]

# Clean name of each of the first 38 raw fields that is renamed.
RENAMED = {
    "amplitude_id": "id_amplitude",
    "amplitude_attribution_ids": "ids_amplitude_attributed",
    "user_id": "id_user",
    "device_id": "id_device",
    "event_id": "id_event",
    "app": "id_app",
    "session_id": "id_session",
}

# The clean table writes these two fields' names as constant text, not their values.
CONSTANT_IDS = {"$schema": "id_schema", "$insert_id": "id_inserted"}
CONSTANT_TEXT = {"id_schema": "$schema", "id_inserted": "$insert_id"}

# Clean timestamp column of each raw time field.
TIME_FIELDS = {
    "server_received_time": "ts_server_received",
    "event_time": "ts_event",
    "server_upload_time": "ts_server_uploaded",
    "user_creation_time": "ts_user_created",
    "client_event_time": "ts_client_event",
    "client_upload_time": "ts_client_uploaded",
    "processed_time": "ts_processed",
}

UTM_PARAMS = ["source", "medium", "campaign", "content", "term"]

# Text that reads as true or false; anything else is NULL.
TRUE_TEXT = ["t", "true", "y", "yes", "1"]
FALSE_TEXT = ["f", "false", "n", "no", "0"]

# yyyy-MM-dd, a space or T, HH:mm:ss, up to six fraction digits, optional Z or +-HH:mm.
TIMESTAMP_PATTERN = (r"^\s*((?!0000)\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)"
                     r"(Z|[+-]\d{2}:\d{2})?\s*$")


def _raw_name(field: str) -> str:
    return field[1:] if field.startswith("$") else field


def _clean_spec() -> list[tuple[str, list[str]]]:
    """(clean column, raw fields it reads), in clean-table order."""
    spec: list[tuple[str, list[str]]] = []
    for field in RAW_FIELDS[:38]:
        if field in CONSTANT_IDS:
            spec.append((CONSTANT_IDS[field], []))
        else:
            spec.append((RENAMED.get(field, field), [field]))
    spec += [(f"up_utm_{p}", ["user_properties"]) for p in UTM_PARAMS]
    spec.append(("ep_house_id", ["event_properties"]))
    spec.append(("is_paying", ["paying"]))
    spec.append(("is_attribution_event", ["is_attribution_event"]))
    spec += [(clean, [raw]) for raw, clean in TIME_FIELDS.items()]
    return spec


CLEAN_SPEC = _clean_spec()
CLEAN_COLUMNS = [name for name, _ in CLEAN_SPEC]


def raw_fields_for(columns: Iterable[str] | None = None) -> list[str]:
    """Raw JSON keys needed to build the given clean columns (all 53 when None)."""
    wanted = set(CLEAN_COLUMNS if columns is None else columns)
    unknown = wanted - set(CLEAN_COLUMNS)
    if unknown:
        raise ValueError(f"not clean columns: {sorted(unknown)}")
    needed = {raw for name, raws in CLEAN_SPEC if name in wanted for raw in raws}
    return [f for f in RAW_FIELDS if f in needed]


def entrance_uri(user_properties: Column) -> Column:
    """The visitor's landing URL: key entrance_uri of the user-property bag, as text."""
    return F.get_json_object(user_properties, "$.entrance_uri")


def utm_value(uri: Column, param: str) -> Column:
    """Campaign parameter `param` of a URL, or 'direct'.

    The first `utm_<param>=` followed by at least one character other than &, | and $
    gives that run. Matching is case-sensitive and unanchored; nothing is decoded and a
    #fragment stays. No match or a NULL URL gives 'direct'.
    """
    found = F.regexp_extract(uri, rf"utm_{param}=([^&|$]+)", 1)
    return F.coalesce(F.nullif(found, F.lit("")), F.lit("direct"))


def house_id(event_properties: Column) -> Column:
    """Top-level house_id of the event-property bag as text; NULL if absent or unreadable."""
    return F.get_json_object(event_properties, "$.house_id")


def paying_flag(paying: Column) -> Column:
    """Boolean of the paying text: t/true/y/yes/1 and f/false/n/no/0, trimmed, any case."""
    text = F.lower(F.regexp_replace(paying, r"^\s+|\s+$", ""))
    return (F.when(text.isin(TRUE_TEXT), F.lit(True))
            .when(text.isin(FALSE_TEXT), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def parse_timestamp(text: Column) -> Column:
    """UTC timestamp of a date-time text, NULL when it is not one. No zone means UTC."""
    day = F.regexp_extract(text, TIMESTAMP_PATTERN, 1)
    clock = F.regexp_extract(text, TIMESTAMP_PATTERN, 2)
    zone = F.regexp_extract(text, TIMESTAMP_PATTERN, 3)
    iso = F.concat(day, F.lit("T"), clock, F.when(zone == "", F.lit("Z")).otherwise(zone))
    return F.when(day != "", iso.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(_whole_units(ts, 86_400_000_000).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_micros(_whole_units(ts, 3_600_000_000) * F.lit(3_600_000_000))


def _whole_units(ts: Column, micros: int) -> Column:
    """Whole units since 1970, rounded down. Far dates need integers: a double rounds them up."""
    since = F.unix_micros(ts)
    return F.call_function("div", since - F.pmod(since, F.lit(micros)), F.lit(micros))


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds, with fraction."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def clean_columns(columns: Iterable[str] | None = None) -> list[Column]:
    """Column expressions of the clean form over a raw DataFrame with text fields.

    The raw DataFrame names fields without a leading `$`. Pass `columns` to build a subset.
    """
    wanted = set(CLEAN_COLUMNS if columns is None else columns)
    uri = entrance_uri(F.col("user_properties"))
    exprs: list[Column] = []
    for name, raws in CLEAN_SPEC:
        if name not in wanted:
            continue
        if name in CONSTANT_TEXT:
            expr = F.lit(CONSTANT_TEXT[name])
        elif name.startswith("up_utm_"):
            expr = utm_value(uri, name[len("up_utm_"):])
        elif name == "ep_house_id":
            expr = house_id(F.col("event_properties"))
        elif name == "is_paying":
            expr = paying_flag(F.col("paying"))
        elif name in TIME_FIELDS.values():
            expr = parse_timestamp(F.col(raws[0]))
        else:
            expr = F.col(_raw_name(raws[0]))
        exprs.append(expr.alias(name))
    return exprs


def clean(raw: DataFrame, columns: Iterable[str] | None = None,
          keep: Iterable[str] = ()) -> DataFrame:
    """The clean form of raw rows: all 53 columns, or the subset in `columns`.

    Raw fields missing from `raw` (a field no loaded file had) read as NULL text. `keep`
    names raw columns to carry in front of the clean ones.
    """
    present = set(raw.columns)
    needed = [_raw_name(f) for f in raw_fields_for(columns)]
    missing = [f for f in needed if f not in present]
    if missing:
        raw = raw.select("*", *[F.lit(None).cast("string").alias(f) for f in missing])
    return raw.select(*keep, *clean_columns(columns))
