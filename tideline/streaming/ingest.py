"""Incremental raw ("bronze") ingest of a landing folder of JSON-lines files.

Each file of the folder is loaded exactly once into a Parquet table partitioned by app and
event type. Every top-level field becomes a string column (a leading `$` dropped), nested
objects stay JSON text, each row carries `input_file_name`, and a line that is not one
JSON object is kept whole in `_corrupt_record`.

How it runs:

* The source is Spark's text file stream over the folder (gzip read by extension, names
  starting with `_` or `.` skipped, files taken oldest first, `max_files_per_trigger` at
  a time). The sink is the Parquet file sink, whose commit log makes every batch
  exactly-once: a batch interrupted after writing is redone, and its files never show.
* The schema is a list of field names saved under the checkpoint. Before the first run it
  is inferred from the files present. Every batch checks its lines for top-level keys the
  schema lacks; such a batch fails before it commits, the keys are added to the saved
  schema and the stream restarts on the same checkpoint, so the batch is redone with the
  new columns. Rows loaded earlier read NULL in them.
* With `target_file_bytes`, each increment's rows are brought together by partition before
  they are written, so a partition gets one file per increment and more only for its size
  (`tideline.streaming.sizing`). This is for loading a backlog in few large increments.
* With `gathered`, they are brought together too, but Spark cuts large partitions by the size
  that it measures while it shuffles them, so the landing folder is not read beforehand.
* Progress of every batch (input rows as counted after dropping blank lines, duration)
  is recorded by a `ProgressRecorder` and appended to `<checkpoint>/progress`.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions.clean import RAW_FIELDS
from tideline.functions.json_lines import column_name, is_blank, object_fields, top_level_keys
from tideline.operators.tables import quote
from tideline.sources.files import list_names, path_exists, read_document, write_document
from tideline.streaming.progress import ProgressRecorder
from tideline.streaming.sizing import gathered_by_partition, prepare_file_counts

PARTITION_COLUMNS = ["app", "event_type"]
FILE_COLUMN = "input_file_name"
CORRUPT_COLUMN = "_corrupt_record"
_NEW_FIELDS = re.compile(r"tideline-new-fields(\[.*?\])end")


@dataclass
class IngestPaths:
    """Landing folder, raw table folder and checkpoint folder of one ingest."""

    source: str
    table: str
    checkpoint: str

    @property
    def schema_dir(self) -> str:
        return f"{self.checkpoint.rstrip('/')}/schema"

    @property
    def stream_dir(self) -> str:
        return f"{self.checkpoint.rstrip('/')}/stream"

    @property
    def file_counts_dir(self) -> str:
        return f"{self.checkpoint.rstrip('/')}/file_counts"

    @property
    def progress_dir(self) -> str:
        return f"{self.checkpoint.rstrip('/')}/progress"


@dataclass
class SavedSchema:
    """Fields of a raw table, the run that added each, and the number of runs so far."""

    fields: list[str] = field(default_factory=list)
    added_in_run: dict[str, int] = field(default_factory=dict)
    runs: int = 0

    def columns(self) -> list[str]:
        return column_names(self.fields)

    def widened(self, new_fields, run: int) -> SavedSchema:
        fields = list(self.fields)
        added = dict(self.added_in_run)
        for f in [f for f in dict.fromkeys(new_fields) if f not in set(fields)]:
            fields.append(f)
            added[f] = run
        return SavedSchema(ordered_fields(fields), added, self.runs)

    def struct(self) -> T.StructType:
        """All columns as strings: fields, source file, corrupt record."""
        names = [*self.columns(), FILE_COLUMN, CORRUPT_COLUMN]
        return T.StructType([T.StructField(n, T.StringType()) for n in names])


def ordered_fields(fields) -> list[str]:
    """The 47 known tracking fields in their usual order, then the others as given."""
    fields = list(dict.fromkeys(fields))
    known = [f for f in RAW_FIELDS if f in set(fields)]
    return known + [f for f in fields if f not in set(RAW_FIELDS)]


def column_names(fields: list[str]) -> list[str]:
    """A column for each field, no two alike but for case, as Spark does not tell those apart.

    Known tracking fields and the ingest's own columns keep their names. Any other field whose
    name is taken gets a number (`City` becomes `City_2`). A field's column never changes when
    others are added after it.
    """
    taken = {column_name(f).lower() for f in RAW_FIELDS} | {FILE_COLUMN, CORRUPT_COLUMN}
    names = []
    for f in fields:
        name = plain = column_name(f) or "_"
        if f not in RAW_FIELDS:
            number = 2
            while name.lower() in taken:
                name, number = f"{plain}_{number}", number + 1
        taken.add(name.lower())
        names.append(name)
    return names


def _versions(spark: SparkSession, paths: IngestPaths) -> list[str]:
    """Names of all versions of the saved schema, oldest first, one half-written included."""
    return sorted(n for n in list_names(spark, paths.schema_dir) if n.startswith("v"))


def load_schema(spark: SparkSession, paths: IngestPaths) -> SavedSchema:
    """The newest schema saved as a whole; one that is being written does not count yet."""
    for version in reversed(_versions(spark, paths)):
        if path_exists(spark, f"{paths.schema_dir}/{version}/_SUCCESS"):
            doc = read_document(spark, f"{paths.schema_dir}/{version}")
            return SavedSchema(doc["fields"], {k: int(v) for k, v in doc["added_in_run"].items()}, int(doc["runs"]))
    return SavedSchema()


def save_schema(spark: SparkSession, paths: IngestPaths, schema: SavedSchema) -> None:
    versions = _versions(spark, paths)
    nxt = int(versions[-1][1:]) + 1 if versions else 0
    write_document(spark, f"{paths.schema_dir}/v{nxt:06d}",
                   {"fields": schema.fields, "added_in_run": schema.added_in_run, "runs": schema.runs})


def discover_fields(spark: SparkSession, folder: str) -> list[str]:
    """Top-level keys of the JSON-object lines under `folder`, in order of first arrival.

    Reads every data file. Keys are ordered by the modification time and path of the first
    file holding them, then by name. Only one row per distinct key (as many as the schema is
    wide) reaches the driver.
    """
    if not path_exists(spark, folder):
        return []
    text = spark.read.option("recursiveFileLookup", "true").text(folder)
    keys = text.select(F.explode(top_level_keys(F.col("value"))).alias("k"),
                       F.col("_metadata.file_modification_time").alias("t"),
                       F.col("_metadata.file_path").alias("p"))
    first = keys.groupBy("k").agg(F.min(F.struct("t", "p")).alias("f"))
    rows = first.select("k", "f.t", "f.p").collect()
    return [r.k for r in sorted(rows, key=lambda r: (r.t, r.p, r.k))]


def raw_rows(text: DataFrame, fields: list[str], guard: bool = True) -> DataFrame:
    """Raw rows of a text DataFrame (`value` plus `_metadata`): one per non-blank line.

    With `guard`, a line holding a top-level key outside `fields` raises an error that
    names the new keys.
    """
    line = F.col("value")
    ok, obj = object_fields(line, fields)
    rows = text.where(~is_blank(line))
    if guard:
        known = F.array(*[F.lit(f) for f in fields]) if fields else F.array().cast("array<string>")
        new = F.array_except(F.coalesce(top_level_keys(line), F.array().cast("array<string>")), known)
        rows = rows.where(F.when(F.size(new) == 0, F.lit(True)).otherwise(F.raise_error(
            F.concat(F.lit("tideline-new-fields"), F.to_json(new), F.lit("end"))).cast("boolean")))
    # Fields are taken by position: their names may differ in case only.
    by_position = T.StructType([T.StructField(f"f{i}", T.StringType()) for i in range(len(fields))])
    staged = rows.select(obj.cast(by_position).alias("_obj"), F.col("_metadata.file_path").alias(FILE_COLUMN),
                         F.when(~ok, line).alias(CORRUPT_COLUMN))
    return staged.select(*[F.col("_obj").getField(f"f{i}").alias(c) for i, c in enumerate(column_names(fields))],
                         FILE_COLUMN, CORRUPT_COLUMN)


def new_fields_of(error: Exception) -> list[str] | None:
    import json
    m = _NEW_FIELDS.search(str(error))
    return json.loads(m.group(1)) if m else None


def read_raw(spark: SparkSession, paths: IngestPaths, schema: SavedSchema | None = None) -> DataFrame:
    """The raw table as committed so far, every column as text, in schema order."""
    schema = schema or load_schema(spark, paths)
    struct = schema.struct()
    if not path_exists(spark, f"{paths.table.rstrip('/')}/_spark_metadata"):
        return spark.createDataFrame([], struct)
    return spark.read.schema(struct).parquet(paths.table).select(*[F.col(quote(c)) for c in struct.fieldNames()])


@dataclass
class RunResult:
    run: int
    batches: list[dict]
    restarts: int


class RawIngest:
    """One raw ingest: landing folder -> partitioned raw table, resumable on its checkpoint.

    `metrics` are extra aggregates observed on every batch's parsed rows, next to `rows`;
    `transform` then may add steps before the write (for example a rule that drops rows).
    With `fixed_fields` the schema is given, nothing is inferred, and keys outside it are
    ignored instead of widening the table. With `target_file_bytes` an increment leaves one
    file per partition that it brings rows, plus one for every so many bytes. With `gathered` it
    leaves few files per partition, however many landing files it takes.
    """

    def __init__(self, spark: SparkSession, paths: IngestPaths, max_files_per_trigger: int | None = 1,
                 query_name: str = "raw_events_ingest", partition_columns=PARTITION_COLUMNS,
                 transform: Callable[[DataFrame], DataFrame] | None = None,
                 metrics: Mapping[str, Column] | None = None, fixed_fields: list[str] | None = None,
                 target_file_bytes: int | None = None, gathered: bool = False):
        self.spark = spark
        self.target_file_bytes = target_file_bytes
        self.gathered = gathered
        self.fixed_fields = None if fixed_fields is None else ordered_fields(fixed_fields)
        self.paths = paths
        self.max_files = max_files_per_trigger
        self.query_name = query_name
        self.partition_columns = list(partition_columns)
        self.transform = transform
        self.metrics = dict(metrics or {})
        self.recorder = ProgressRecorder({query_name}, metric_name=query_name)
        self._query = None
        self._trigger: dict = {}
        self._restarts = 0

    # schema
    def prepare(self) -> SavedSchema:
        """Load the saved schema; before the first run infer it from the files present."""
        schema = load_schema(self.spark, self.paths)
        if not schema.fields and self.fixed_fields is not None:
            schema = SavedSchema().widened(self.fixed_fields, 1)
            save_schema(self.spark, self.paths, schema)
        elif not schema.fields:
            found = discover_fields(self.spark, self.paths.source)
            schema = SavedSchema().widened([*found, *self.partition_columns], 1)
            save_schema(self.spark, self.paths, schema)
        return schema

    def _widen(self, new: list[str]) -> None:
        """Adds the new fields, and all others that the folder holds by now, in one restart."""
        schema = load_schema(self.spark, self.paths)
        new = [*new, *discover_fields(self.spark, self.paths.source)]
        save_schema(self.spark, self.paths, schema.widened(new, max(schema.runs, 1)))
        self._restarts += 1

    # stream
    def _start(self, **trigger):
        schema = load_schema(self.spark, self.paths)
        reader = self.spark.readStream.format("text").option("recursiveFileLookup", "true")
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        rows = raw_rows(reader.load(self.paths.source), schema.fields, guard=self.fixed_fields is None)
        observed = [F.count(F.lit(1)).alias("rows"), *[c.alias(n) for n, c in self.metrics.items()]]
        rows = rows.observe(self.query_name, *observed)
        if self.transform is not None:
            rows = self.transform(rows)
        if self.target_file_bytes:
            rows = gathered_by_partition(rows, self.partition_columns, self.paths.file_counts_dir)
        elif self.gathered:
            rows = rows.hint("rebalance", *[F.col(c) for c in self.partition_columns])
        writer = (rows.writeStream.format("parquet").partitionBy(*self.partition_columns)
                  .option("checkpointLocation", self.paths.stream_dir).queryName(self.query_name)
                  .trigger(**trigger))
        return writer.start(self.paths.table)

    def _begin_run(self) -> int:
        self.prepare()
        if self.target_file_bytes:
            prepare_file_counts(self.spark, self.paths.source, self.partition_columns,
                                self.paths.file_counts_dir, self.target_file_bytes, self.max_files)
        schema = load_schema(self.spark, self.paths)
        schema.runs += 1
        save_schema(self.spark, self.paths, schema)
        self.spark.streams.addListener(self.recorder)
        self._restarts = 0
        self._first_row = len(self.recorder.rows)
        return schema.runs

    def _end_run(self, run: int) -> RunResult:
        if self._query is not None:
            self.recorder.wait_for(self._query)
        self.recorder.flush(self.spark, self.paths.progress_dir)
        self.spark.streams.removeListener(self.recorder)
        return RunResult(run, self.recorder.rows[self._first_row:], self._restarts)

    def _supervise(self, wait: Callable) -> None:
        while True:
            try:
                wait(self._query)
                return
            except StreamingQueryException as err:
                new = new_fields_of(err)
                if not new:
                    raise
                self._widen(sorted(new))
                self._query = self._start(**self._trigger)

    def _await_logging(self, query, every_s: float = 10.0) -> None:
        """Wait for the query to end, appending its progress rows every `every_s` seconds."""
        while not query.awaitTermination(every_s):
            self.recorder.flush(self.spark, self.paths.progress_dir)

    def run_available_now(self) -> RunResult:
        """Load every file not loaded yet, then stop (one drained run)."""
        run = self._begin_run()
        try:
            self._trigger = {"availableNow": True}
            self._query = self._start(**self._trigger)
            self._supervise(self._await_logging)
        except BaseException:
            self.spark.streams.removeListener(self.recorder)
            raise
        return self._end_run(run)

    def start(self, processing_time: str = "1 hour") -> int:
        """Start a continuous run that looks for new files every `processing_time`."""
        run = self._begin_run()
        try:
            self._trigger = {"processingTime": processing_time}
            self._query = self._start(**self._trigger)
        except BaseException:
            self.spark.streams.removeListener(self.recorder)
            raise
        return run

    def run_on_interval(self, processing_time: str = "1 hour") -> RunResult:
        """Look for new files every `processing_time` and block until the stream is stopped.

        New fields restart the stream without help, and progress is written as it goes.
        """
        run = self.start(processing_time)
        try:
            self._supervise(self._await_logging)
        except BaseException:
            self.spark.streams.removeListener(self.recorder)
            raise
        return self._end_run(run)

    def process_all_available(self) -> None:
        """Block until every file present now is loaded (restarting on new fields)."""
        self._supervise(lambda q: q.processAllAvailable())

    def stop(self, run: int) -> RunResult:
        """Stop the continuous run after its current batch; progress stays committed."""
        if self._query is not None and self._query.isActive:
            self._query.stop()
        return self._end_run(run)

    def table(self) -> DataFrame:
        return read_raw(self.spark, self.paths)
