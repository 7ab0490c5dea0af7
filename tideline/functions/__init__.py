"""Column functions: JSON-lines reading and the clean form of tracking events."""

from tideline.functions.clean import (
    CLEAN_COLUMNS, RAW_FIELDS, clean, clean_columns, house_id, paying_flag, parse_timestamp,
    raw_fields_for, seconds_between, utc_date, utc_hour, utm_value,
)
from tideline.functions.json_lines import (
    column_name, is_blank, is_json_object, object_fields, parse_lines, top_level_keys,
)

__all__ = [
    "CLEAN_COLUMNS", "RAW_FIELDS", "clean", "clean_columns", "column_name", "house_id",
    "is_blank", "is_json_object", "object_fields", "parse_lines", "parse_timestamp",
    "paying_flag", "raw_fields_for", "seconds_between", "top_level_keys", "utc_date",
    "utc_hour", "utm_value",
]
