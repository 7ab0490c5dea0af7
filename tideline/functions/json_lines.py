"""Reading JSON-lines text: validity, top-level fields as text, field discovery.

A tracking line is usable when, trimmed, it is exactly one JSON object: cut-short text, a
scalar, an array or anything after the closing brace makes it bad. Spark's JSON reader alone
accepts trailing text, so a line is parsed inside a two-element array `[line,{}]`; the parse
succeeds with exactly two elements, the first non-NULL, only for a single object.

Raw values are text: JSON strings give their content, numbers and booleans their text,
objects and arrays compact JSON text, and JSON null or an absent key gives NULL. Reading a
field as a Spark string yields exactly that.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strict JSON: no single quotes, no NaN/Infinity, no comments.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def column_name(field: str) -> str:
    """Column name of a top-level JSON key: a leading `$` is dropped (`$insert_id` -> insert_id)."""
    return field[1:] if field.startswith("$") else field


def is_blank(line: Column) -> Column:
    """True for an empty or white-space-only line."""
    return F.regexp_like(line, F.lit(r"^\s*$"))


def object_fields(line: Column, fields: Iterable[str]) -> tuple[Column, Column]:
    """Parse `line` as one JSON object; return (is_object, struct of `fields` as strings).

    The struct is NULL when the line is not exactly one JSON object.
    """
    schema = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in fields]))
    parsed = F.from_json(F.concat(F.lit("["), line, F.lit(",{}]")), schema, STRICT_JSON)
    ok = F.coalesce((F.size(parsed) == 2) & parsed.getItem(0).isNotNull(), F.lit(False))
    return ok, F.when(ok, parsed.getItem(0))


def is_json_object(line: Column) -> Column:
    """True when the line is exactly one JSON object (field values are not needed)."""
    ok, _ = object_fields(line, [])
    return ok


def parse_lines(lines: DataFrame, fields: Iterable[str], line_col: str = "line",
                keep: Iterable[str] = ("file_path", "line_no")) -> DataFrame:
    """One row per non-blank line: `keep` columns, `_is_object`, `_line` and each field as text.

    Field columns are named by `column_name` and are NULL on lines that are not an object.
    """
    fields = list(dict.fromkeys(fields))
    ok, obj = object_fields(F.col(line_col), fields)
    staged = (lines.where(~is_blank(F.col(line_col)))
              .select(*keep, F.col(line_col).alias("_line"), ok.alias("_is_object"),
                      obj.alias("_obj")))
    return staged.select(*keep, "_line", "_is_object",
                         *[F.col("_obj").getField(f).alias(column_name(f)) for f in fields])


def top_level_keys(line: Column) -> Column:
    """Distinct top-level keys of a JSON-object line as an array (NULL for other lines)."""
    return F.when(is_json_object(line), F.array_distinct(F.json_object_keys(line)))
