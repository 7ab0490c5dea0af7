"""Batch sources: Parquet tables of a data folder, tracking lines as raw and clean events."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.clean import RAW_FIELDS, clean, raw_fields_for
from tideline.functions.json_lines import parse_lines


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table `name` of a data folder holding one `<name>.parquet` per table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """`df`, spread over the cluster's cores when its scan has fewer splits than that.

    Line tables are parsed row by row, which is CPU-bound; a file with a single row
    group would otherwise be parsed by one task. Large inputs already have more splits
    than cores and pass through unchanged, without a shuffle.

    Lines are dealt by the hash of their place. Dealing them in turn would have each task sort all
    its lines first, so that a task that is run again deals them alike, and hold them in memory.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, "file_path", "line_no")
    return df


def load_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A line table (file_path, line_no, line) of a data folder, spread for parsing."""
    return spread(load(spark, data_dir, name))


def raw_events(lines: DataFrame, fields: Iterable[str] = RAW_FIELDS,
               keep: Iterable[str] = ("file_path", "line_no")) -> DataFrame:
    """Raw rows of tracking lines: one per non-blank line, fields as text.

    Lines that are not one JSON object stay, with `_is_object` false and NULL fields.
    """
    return parse_lines(lines, fields, keep=keep)


def parsed_events(lines: DataFrame, fields: Iterable[str] = RAW_FIELDS,
                  keep: Iterable[str] = ("file_path", "line_no")) -> DataFrame:
    """Raw rows of the lines that are one JSON object (blank and bad lines skipped)."""
    return raw_events(lines, fields, keep).where("_is_object")


def clean_events(lines: DataFrame, columns: Iterable[str] | None = None,
                 keep: Iterable[str] = ()) -> DataFrame:
    """Clean form of every JSON-object tracking line; repeats and NULL uuids kept.

    Only the raw fields behind `columns` are parsed. `keep` carries line columns along.
    """
    columns = None if columns is None else list(columns)
    keep = list(keep)
    raw = parsed_events(lines, raw_fields_for(columns), keep=keep)
    return clean(raw, columns, keep=keep)


def clean_table(lines: DataFrame, columns: Iterable[str] | None = None,
                keep: Iterable[str] = ()) -> DataFrame:
    """The clean events table: clean rows whose uuid is not NULL, repeats kept."""
    columns = None if columns is None else list(columns)
    with_uuid = None if columns is None else list(dict.fromkeys([*columns, "uuid"]))
    rows = clean_events(lines, with_uuid, keep).where(F.col("uuid").isNotNull())
    return rows if columns is None else rows.select(*keep, *columns)
