"""One typed raw table per call-centre export folder, each loaded incrementally.

Each listed folder gets its own stream and checkpoint: column types are inferred from the
folder's files before the first run and saved in the checkpoint (later runs reuse them),
a line that is not one JSON object is kept in `_corrupt_record`, and every row carries its
source file. A value that does not fit its saved type reads NULL, and `_misfit_record` keeps
that row's whole line. A field that first appears in a later file widens the saved schema (saved
fields keep their type) and the stream restarts, as the raw tracking ingest does. Streams
run a few at a time; each registers its table with a comment.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.sources.dialer import folder_schema
from tideline.functions.json_lines import is_blank, is_json_object, top_level_keys
from tideline.operators.tables import publish_table
from tideline.sources.files import list_names, path_exists, read_document, write_document
from tideline.streaming.ingest import new_fields_of

CORRUPT = "_corrupt_record"
MISFIT = "_misfit_record"


@dataclass
class FolderIngest:
    folder: str
    source: str
    table: str
    checkpoint: str

    @property
    def schema_dir(self) -> str:
        return f"{self.checkpoint}/schema"

    def _versions(self, spark: SparkSession) -> list[str]:
        return sorted(n for n in list_names(spark, self.schema_dir) if n.startswith("v"))

    def schema(self, spark: SparkSession) -> T.StructType:
        """Saved column types, inferred from the folder's files on the first run."""
        versions = self._versions(spark)
        if versions:
            return T.StructType.fromJson(read_document(spark, f"{self.schema_dir}/{versions[-1]}"))
        schema = folder_schema(self._infer(spark), True)
        write_document(spark, f"{self.schema_dir}/v{0:06d}", schema.jsonValue())
        return schema

    def table_schema(self, spark: SparkSession) -> T.StructType:
        return self.schema(spark).add("input_file_name", "string").add(MISFIT, "string")

    def _infer(self, spark: SparkSession) -> T.StructType:
        inferred = spark.read.option("recursiveFileLookup", "true").json(self.source).schema
        return T.StructType([f for f in inferred.fields if f.name != CORRUPT])

    def widen(self, spark: SparkSession, new_fields: list[str]) -> T.StructType:
        """Add newly seen fields with their inferred types; saved fields keep their type."""
        current = self.schema(spark)
        inferred = {f.name: f for f in folder_schema(self._infer(spark), False).fields}
        known = [f for f in current.fields if f.name != CORRUPT]
        added = [inferred.get(n, T.StructField(n, T.StringType())) for n in new_fields
                 if n not in {f.name for f in known}]
        schema = T.StructType([*known, *added, T.StructField(CORRUPT, T.StringType())])
        write_document(spark, f"{self.schema_dir}/v{len(self._versions(spark)):06d}", schema.jsonValue())
        return schema

    def start(self, spark: SparkSession):
        """Stream the folder's lines, parsed with the saved types.

        A line with a top-level key the schema lacks fails its batch before it commits
        (see `run_available_now`, which widens the schema and restarts).
        """
        schema = self.schema(spark)
        fields = [f.name for f in schema.fields if f.name != CORRUPT]
        line = F.col("value")
        text = (spark.readStream.format("text").option("recursiveFileLookup", "true")
                .load(self.source).where(~is_blank(line)))
        known = F.array(*[F.lit(f) for f in fields]) if fields else F.array().cast("array<string>")
        new = F.array_except(F.coalesce(top_level_keys(line), F.array().cast("array<string>")), known)
        guarded = text.where(F.when(F.size(new) == 0, F.lit(True)).otherwise(F.raise_error(
            F.concat(F.lit("tideline-new-fields"), F.to_json(new), F.lit("end"))).cast("boolean")))
        parsed = F.from_json(line, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
        rows = guarded.select(parsed.alias("r"), is_json_object(line).alias("ok"), line.alias("line"),
                              F.col("_metadata.file_path").alias("input_file_name"))
        values = [F.when(F.col("ok"), F.col("r").getField(f)).alias(f) for f in fields]
        rows = rows.select(*values, F.when(~F.col("ok"), F.col("line")).alias(CORRUPT), "input_file_name",
                           F.when(F.col("ok"), F.col("r").getField(CORRUPT)).alias(MISFIT))
        return (rows.writeStream.format("parquet")
                .option("checkpointLocation", f"{self.checkpoint}/stream")
                .queryName(f"dialer_{self.folder}").trigger(availableNow=True).start(self.table))

    def run_available_now(self, spark: SparkSession) -> None:
        """Load every new file and register the table; a new field widens it on the way."""
        while True:
            try:
                self.start(spark).awaitTermination()
                break
            except StreamingQueryException as err:
                new = new_fields_of(err)
                if not new:
                    raise
                self.widen(spark, sorted(new))
        publish_table(spark, self.folder, self.table_schema(spark), self.table, [],
                      f"Call-centre raw data for {self.folder}", "bronze")

    def read(self, spark: SparkSession) -> DataFrame:
        schema = self.table_schema(spark)
        if not path_exists(spark, f"{self.table}/_spark_metadata"):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.table)


def folder_ingests(root: str, folders: list[str], tables_root: str,
                   prefix: str = "exports/dialer") -> list[FolderIngest]:
    base = tables_root.rstrip("/")
    return [FolderIngest(f, f"{root.rstrip('/')}/{prefix}/{f}", f"{base}/tables/{f}", f"{base}/checkpoints/{f}")
            for f in folders]


def ingest_many(spark: SparkSession, ingests: list[FolderIngest], max_parallel: int = 8) -> None:
    """Load the new files of every folder that exists, `max_parallel` folders at a time."""
    present = [i for i in ingests if path_exists(spark, i.source)]
    with ThreadPoolExecutor(max_parallel) as pool:
        list(pool.map(lambda i: i.run_available_now(spark), present))


def load_summary(spark: SparkSession, ingests: list[FolderIngest]) -> DataFrame:
    """Per loaded table: rows, files with rows and rows kept as corrupt."""
    parts = []
    for ing in ingests:
        df = ing.read(spark)
        corrupt = F.col(CORRUPT).isNotNull() if CORRUPT in df.columns else F.lit(False)
        parts.append(df.agg(F.lit(ing.folder).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                            F.count_distinct("input_file_name").alias("files"),
                            F.count_if(corrupt).alias("corrupt_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_reconcile(lines: DataFrame, loaded: DataFrame, listed: list[str]) -> DataFrame:
    """Per export folder: listed or not, files and non-blank lines, and what was loaded.

    `lines` has folder, file_path, line; `loaded` has table_name, rows, files.
    """
    per_folder = lines.groupBy("folder").agg(
        F.count_distinct("file_path").alias("files"),
        F.count_if(~is_blank(F.col("line"))).alias("lines"))
    is_listed = F.col("folder").isin(listed)
    joined = per_folder.join(loaded, per_folder["folder"] == loaded["table_name"], "left")
    return joined.select("folder", is_listed.alias("listed"), per_folder["files"], "lines",
                         F.when(is_listed, F.coalesce("rows", F.lit(0))).cast("bigint").alias("loaded_rows"),
                         F.when(is_listed, F.coalesce(loaded["files"], F.lit(0))).cast("bigint").alias("loaded_files"))

