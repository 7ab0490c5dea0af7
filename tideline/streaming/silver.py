"""Raw -> clean ("silver") as an incremental stream, and the declarative two-hop load.

The clean stream reads the raw table's committed files as a Parquet file stream, applies
the clean projection (no deduplication) and appends to a Parquet table partitioned by
`id_app` and `event_type`, with its own checkpoint: each raw row becomes clean once.

`bronze_silver` is the two-hop pipeline: landing files -> bronze -> silver, each hop under
quality rules of the caller's choice (by default, bronze drops rows without a uuid). Every rule
is counted over all rows that reach its hop, before any is dropped. Both tables are published
in the catalog with a comment and a quality tier, and every hop writes its definition and
per-batch progress (rows written, rule counts) to the pipeline's run log.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions.clean import CLEAN_COLUMNS, clean
from tideline.operators.quality import BrokenRule, Rule, expectation_results, rule_counts, under_rules
from tideline.operators.tables import publish_table
from tideline.sources.files import path_exists
from tideline.streaming.ingest import IngestPaths, RawIngest, load_schema, raw_rows, read_raw
from tideline.streaming.progress import ProgressRecorder
from tideline.streaming.runlog import RunLog

SILVER_PARTITIONS = ["id_app", "event_type"]
BRONZE_RULES = (Rule("valid_uuid", "uuid IS NOT NULL", "drop"),)


def clean_schema(spark: SparkSession) -> T.StructType:
    """Schema of the clean table (53 columns)."""
    raw = spark.createDataFrame([], "app string")
    return clean(raw).schema


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """A clean table folder written by a file sink, in clean-column order."""
    schema = clean_schema(spark)
    if not path_exists(spark, f"{path.rstrip('/')}/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*CLEAN_COLUMNS)


def clean_stream(spark: SparkSession, raw: IngestPaths, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw table read incrementally, in clean form."""
    reader = spark.readStream.schema(load_schema(spark, raw).struct())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return clean(reader.parquet(raw.table))


@dataclass
class SilverPaths:
    table: str
    checkpoint: str


def run_clean_stream(spark: SparkSession, raw: IngestPaths, silver: SilverPaths,
                     query_name: str = "silver_from_bronze", rules: Sequence[Rule] = ()) -> list[dict]:
    """Append the clean form of raw rows not seen before, under `rules`; returns per-batch progress."""
    recorder = ProgressRecorder({query_name}, metric_name=query_name)
    spark.streams.addListener(recorder)
    try:
        counts = [F.count(F.lit(1)).alias("rows"), *(c.alias(n) for n, c in rule_counts(rules).items())]
        rows = clean_stream(spark, raw).observe(query_name, *counts)
        q = (under_rules(rows, rules).writeStream.format("parquet").partitionBy(*SILVER_PARTITIONS)
             .option("checkpointLocation", silver.checkpoint).queryName(query_name)
             .trigger(availableNow=True).start(silver.table))
        q.awaitTermination()
        recorder.wait_for(q)
    finally:
        spark.streams.removeListener(recorder)
    return recorder.rows


@dataclass
class PipelinePaths:
    """Folders of the two-hop pipeline under one root."""

    source: str
    root: str

    @property
    def bronze(self) -> IngestPaths:
        return IngestPaths(self.source, f"{self.root}/tables/tracking_bronze", f"{self.root}/checkpoints/bronze")

    @property
    def silver(self) -> SilverPaths:
        return SilverPaths(f"{self.root}/tables/tracking_silver", f"{self.root}/checkpoints/silver")

    @property
    def log(self) -> str:
        return f"{self.root}/system/events"


def _must_hold(rules: Sequence[Rule]) -> bool:
    return any(r.action == "fail" for r in rules)


def check_rules(rows: DataFrame, rules: Sequence[Rule], dataset: str, checkpoint: str) -> None:
    """Raises `BrokenRule` if new rows of the stream `rows` break a `fail` rule.

    The stream has a checkpoint of its own, on which a check that fails leaves no mark: the same
    rows are checked again next time. Without `fail` rules the rows are not read, only marked as
    seen, so a rule that must hold from the next run on is not held against them.
    """
    must_hold = _must_hold(rules)
    broken: list[BrokenRule] = []

    def count(batch: DataFrame, _: int) -> None:
        if not must_hold:
            return
        found = expectation_results(rules, dataset, batch.agg(*(c.alias(n) for n, c in rule_counts(rules).items())).first().asDict())
        names = [r.name for r, x in zip(rules, found) if r.action == "fail" and x["failed_records"]]
        if names:
            broken.append(BrokenRule(names, found))
            raise broken[0]

    query = (rows.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not broken:
            raise
    if broken:
        raise broken[0]


def bronze_silver(spark: SparkSession, paths: PipelinePaths, pipeline_name: str = "tracking_events",
                  bronze_name: str = "tracking_bronze", silver_name: str = "tracking_silver",
                  max_files_per_trigger: int | None = None, bronze_rules: Sequence[Rule] = BRONZE_RULES,
                  silver_rules: Sequence[Rule] = ()) -> str:
    """Run both hops once over whatever is new; returns the update id written to the log.

    `bronze_rules` see the raw columns, lines that are not one JSON object included, and
    `silver_rules` the clean ones. A hop with a `fail` rule first counts all its rules over everything
    new, and if that rule is broken it ends with a `BrokenRule` error before it writes. The counts
    are in the run log in any case. The next run, under the same or other rules, goes on from what the
    tables hold: rows loaded before are not judged again, and those that stopped the hop are still new.
    """
    log = RunLog(spark, paths.log, pipeline_name)
    update = log.begin_update()
    log.flow_definition(update, bronze_name, [])
    log.flow_definition(update, silver_name, [bronze_name])
    log.flush()

    def record(name: str, rules: Sequence[Rule], batches: list[dict]) -> None:
        for b in batches:
            counts = json.loads(b["metrics"]).get(name, {})
            kept, rows = int(counts.get("kept") or 0), int(b["observed_rows"] or 0)
            log.flow_progress(update, name, name, kept, dropped=rows - kept if rules else None, at=b["started_at"],
                              expectations=expectation_results(rules, name, counts) if rules else None)
        log.flush()

    bronze = RawIngest(spark, paths.bronze, max_files_per_trigger=max_files_per_trigger,
                       query_name=bronze_name, transform=lambda rows: under_rules(rows, bronze_rules),
                       metrics=rule_counts(bronze_rules), gathered=True)
    with log.failures(update, bronze_name):
        text = spark.readStream.format("text").option("recursiveFileLookup", "true").load(paths.source)
        check_rules(raw_rows(text, bronze.prepare().fields, guard=False), bronze_rules, bronze_name,
                    f"{paths.root}/checkpoints/bronze_rules")
        result = bronze.run_available_now()
    record(bronze_name, bronze_rules, result.batches)

    def check_silver() -> None:
        check_rules(clean_stream(spark, paths.bronze), silver_rules, silver_name, f"{paths.root}/checkpoints/silver_rules")

    with log.failures(update, silver_name):
        if _must_hold(silver_rules):
            check_silver()
        cleaned = run_clean_stream(spark, paths.bronze, paths.silver, query_name=silver_name, rules=silver_rules)
        if not _must_hold(silver_rules):
            check_silver()  # marks the rows only once they are loaded: until then a new rule may concern them
    record(silver_name, silver_rules, cleaned)
    log.update_progress(update, "COMPLETED")
    log.flush()

    publish_table(spark, bronze_name, read_raw(spark, paths.bronze).schema, paths.bronze.table,
                  ["app", "event_type"], "Raw tracking events as delivered, one row per line", "bronze")
    publish_table(spark, silver_name, clean_schema(spark), paths.silver.table, SILVER_PARTITIONS,
                  "Clean, typed tracking events with campaign attribution", "silver")
    return update
