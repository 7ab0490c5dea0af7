"""Table maintenance: snapshot, create-if-absent, publish with metadata, compact, merge.

Tables are Parquet folders, optionally registered in the session catalog. Without a
transactional table format, the insert-only merge appends each merge's rows as a new
commit folder under the target and then records the commit in a `_commits/` manifest;
readers take only recorded commits. A replayed merge finds its commit recorded and writes
nothing, and an attempt interrupted before it was recorded is never read, so a crash
between write and bookkeeping neither duplicates nor exposes rows, and nothing is deleted.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from itertools import takewhile
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.sources.files import path_exists, write_text_file

COMMIT_COLUMN = "_commit"


def quote(name: str) -> str:
    """Back-quoted identifier, e.g. `2381904_home_page_viewed_events`."""
    return "`" + name.replace("`", "``") + "`"


def snapshot_table(spark: SparkSession, df: DataFrame, table: str, base_path: str) -> DataFrame:
    """Drop `table` if it exists and recreate it as a copy of `df` as it is now.

    Each snapshot goes to a new folder under `base_path`, so readers of an older snapshot
    are not disturbed and later changes to the source do not show.
    """
    spark.sql(f"DROP TABLE IF EXISTS {quote(table)}")
    location = f"{base_path.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    df.write.format("parquet").option("path", location).saveAsTable(table)
    return spark.table(quote(table))


def create_empty_like(spark: SparkSession, query: DataFrame, table: str, location: str,
                      comment: str | None = None) -> bool:
    """Create `table` at `location` with the query's schema and no rows, only if absent.

    The schema comes from the query with a false filter, which folds to an empty relation,
    so no input is read and no file is written. Returns False when the table existed; its
    rows are then left as they are.
    """
    if spark.catalog.tableExists(table):
        return False
    spark.catalog.createTable(table, path=location, source="parquet",
                              schema=query.where(F.lit(False)).schema, description=comment)
    return True


def table_columns(spark: SparkSession, table: str) -> DataFrame:
    """A catalog table's declared columns: position (from 1), name and Spark type name."""
    cols = spark.catalog.listColumns(table)
    rows = [(i + 1, c.name, c.dataType) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def publish_table(spark: SparkSession, table: str, schema: T.StructType, location: str,
                  partition_cols: list[str], comment: str, quality: str) -> None:
    """Register a Parquet folder as `table` with a comment, a quality tier and partitioning.

    The table is declared on an empty, hidden folder inside `location` and then pointed
    at `location`, so the declared columns and partitioning are kept even when the folder
    already holds data. The catalog then answers SHOW CREATE TABLE and DESCRIBE. A table
    that lacks columns or points elsewhere is declared anew. Publishing again after a load
    shows readers by name the files that it added.
    """
    if not _published(spark, table, schema, location):
        cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
        parts = f"PARTITIONED BY ({', '.join(quote(c) for c in partition_cols)})" if partition_cols else ""
        text = comment.replace("\\", "\\\\").replace("'", "\\'")
        placeholder = f"{location.rstrip('/')}/_declared"
        spark.sql(f"""CREATE TABLE {quote(table)} ({cols}) USING parquet
                      {parts} COMMENT '{text}'
                      TBLPROPERTIES ('quality' = '{quality}') LOCATION '{placeholder}'""")
        spark.sql(f"ALTER TABLE {quote(table)} SET LOCATION '{location}'")
    if partition_cols:
        try:
            spark.sql(f"MSCK REPAIR TABLE {quote(table)}")
        except AnalysisException:
            # Catalogs that do not track partitions discover them from the folders on read.
            pass
    spark.catalog.refreshTable(quote(table))  # the session may still know only the files of an earlier read


def _published(spark: SparkSession, table: str, schema: T.StructType, location: str) -> bool:
    """True if the catalog's `table` has all columns and reads `location`; else no such entry is left."""
    if not spark.catalog.tableExists(table):
        return False
    rows = [(r.col_name, r.data_type) for r in spark.sql(f"DESCRIBE EXTENDED {quote(table)}").collect()]
    columns = list(takewhile(lambda r: r[0] and not r[0].startswith("#"), rows))
    details = dict(rows[len(columns):])
    if details.get("Type") != "EXTERNAL":
        raise ValueError(f"{table} holds data of its own and is not replaced")
    present = {name.lower() for name, _ in columns}
    here = details.get("Location", "").removeprefix("file:").rstrip("/") == location.removeprefix("file:").rstrip("/")
    if here and {f.name.lower() for f in schema.fields} <= present:
        return True
    spark.sql(f"DROP TABLE {quote(table)}")  # the entry only: its files lie in a folder of their own
    return False


def table_metadata(spark: SparkSession, table: str) -> dict:
    """Comment, quality tier, partition columns and create statement of a catalog table."""
    info = spark.catalog.getTable(table)
    parts = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quote(table)}").collect()}
    definition = spark.sql(f"SHOW CREATE TABLE {quote(table)}").first()[0]
    return {"table_name": table, "comment": info.description, "quality": props.get("quality"),
            "partition_columns": parts, "definition": definition}


def file_stats(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Per table partition: rows, files and bytes of a file-based DataFrame."""
    per_file = df.select(*partition_cols, F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.file_size").alias("_size"))
    files = per_file.groupBy(*partition_cols, "_file").agg(
        F.count(F.lit(1)).alias("_rows"), F.first("_size").alias("_size"))
    return files.groupBy(*partition_cols).agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("files"),
        F.sum("_size").alias("bytes"))


def compact(df: DataFrame, partition_cols: list[str], destination: str,
            target_file_bytes: int = 128 * 1024 * 1024) -> None:
    """Rewrite a partitioned Parquet table into few large files at `destination`.

    Each table partition gets ceil(bytes / target) buckets; a row's bucket comes from a
    hash of its file and position, so a hot partition (or many copies of one row) spreads
    over several tasks, while a small partition becomes a single file.
    """
    stats = file_stats(df, partition_cols).select(
        *partition_cols, F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_file_bytes)))
        .cast("int").alias("_buckets"))
    rows = df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))
    if not partition_cols:
        raise ValueError("compact needs the table's partition columns")
    sizes = stats.select(*[F.col(f"`{c}`").alias(f"_of_{c}") for c in partition_cols], "_buckets")
    same = [F.col(f"`{c}`").eqNullSafe(F.col(f"`_of_{c}`")) for c in partition_cols]  # NULL is a partition too
    keyed = rows.join(sizes, reduce(and_, same), "left").drop(*[f"_of_{c}" for c in partition_cols])
    bucket = F.pmod(F.xxhash64("_file", "_row"), F.col("_buckets"))
    # An explicit task count (the total number of buckets, one small aggregate) keeps
    # adaptive execution from merging the buckets of a hot partition back into one task.
    tasks = int(stats.agg(F.sum("_buckets")).first()[0] or 1)
    out = (keyed.withColumn("_bucket", bucket)
           .repartition(tasks, *[F.col(c) for c in partition_cols], F.col("_bucket"))
           .drop("_file", "_row", "_buckets", "_bucket"))
    out.write.mode("errorifexists").partitionBy(*partition_cols).parquet(destination)


def compact_published(spark: SparkSession, table: str, destination: str,
                      target_file_bytes: int = 128 * 1024 * 1024) -> None:
    """Compact a published table into `destination`, a new folder, and have its name read from there.

    Readers by name see the old files until the new ones are complete. Columns, comment, quality tier
    and partitioning stay. The old folder is left as it is, so a stream that loads into it can go on;
    publishing the table again after such a load has the name follow the stream's folder.
    """
    about = table_metadata(spark, table)
    rows = spark.table(quote(table))
    compact(rows, about["partition_columns"], destination, target_file_bytes)
    publish_table(spark, table, rows.schema, destination, about["partition_columns"], about["comment"], about["quality"])


def insert_only_rows(source: DataFrame, target_keys: DataFrame, keys: str | list[str],
                     null_safe: bool = False) -> DataFrame:
    """Source rows whose key is absent from `target_keys`; the source is not deduplicated.

    `keys` may be several columns (for example a table name and a uuid); only the last
    may be NULL. By default a NULL key never matches, so such rows are always inserted;
    they bypass the join and cannot pile up in one join task. With `null_safe`, NULL in
    the last key is a value like any other.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    last = keys[-1]
    present = target_keys.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)])
    same = [source[k].eqNullSafe(F.col(f"_key{i}")) if null_safe and k == last else source[k] == F.col(f"_key{i}")
            for i, k in enumerate(keys)]
    if null_safe:
        return source.join(present, reduce(and_, same), "left_anti")
    keyed = source.where(F.col(last).isNotNull())
    new = keyed.join(present.where(F.col(f"_key{len(keys) - 1}").isNotNull()), reduce(and_, same), "left_anti")
    return new.unionByName(source.where(F.col(last).isNull()))


MANIFEST = "_commits"


def committed(spark: SparkSession, target: str, commit_id: str) -> bool:
    """True when commit `commit_id` of the target folder is complete."""
    return path_exists(spark, f"{target.rstrip('/')}/{MANIFEST}/{commit_id}.json")


def append_commit(spark: SparkSession, rows: DataFrame, target: str, commit_id: str,
                  partition_by: tuple[str, ...] = ()) -> bool:
    """Add `rows` to the target folder as commit `commit_id`; False if already committed.

    The rows go to a new folder `_commit=<commit id>.<attempt>` (below any `partition_by`
    folders), written in append mode so nothing present is touched. The commit becomes
    visible when its manifest entry `_commits/<commit id>.json` is written; an attempt that died
    before that is never read, and a replay writes a fresh attempt.
    """
    if committed(spark, target, commit_id):
        return False
    attempt = f"{commit_id}.{uuid.uuid4().hex[:8]}"
    (rows.withColumn(COMMIT_COLUMN, F.lit(attempt)).write.mode("append")
     .partitionBy(*partition_by, COMMIT_COLUMN).parquet(target))
    write_text_file(spark, f"{target.rstrip('/')}/{MANIFEST}/{commit_id}.json", json.dumps({"attempt": attempt}))
    return True


def committed_attempts(spark: SparkSession, target: str) -> DataFrame:
    """The attempt folder name of every complete commit (one row per commit)."""
    manifest = f"{target.rstrip('/')}/{MANIFEST}"
    if not path_exists(spark, manifest):
        return spark.createDataFrame([], "attempt string")
    docs = spark.read.text(manifest)
    return docs.select(F.get_json_object("value", "$.attempt").alias("attempt"))


def read_commits(spark: SparkSession, target: str, schema: T.StructType,
                 partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the complete commits of a commit-folder table, without the commit column."""
    full = T.StructType([*schema.fields, *[T.StructField(c, T.StringType()) for c in partition_by
                                            if c not in schema.fieldNames()],
                         T.StructField(COMMIT_COLUMN, T.StringType())])
    if not path_exists(spark, f"{target.rstrip('/')}/{MANIFEST}"):
        return spark.createDataFrame([], T.StructType([f for f in full.fields if f.name != COMMIT_COLUMN]))
    data = spark.read.schema(full).parquet(target)
    done = committed_attempts(spark, target)
    return data.join(done, data[COMMIT_COLUMN] == done["attempt"], "left_semi").drop(COMMIT_COLUMN)


def merge_insert_only(spark: SparkSession, source: DataFrame, target: str, schema: T.StructType,
                      key: str, commit_id: str) -> bool:
    """Insert into the target folder the source rows whose key it lacks (insert-only merge)."""
    existing = read_commits(spark, target, schema).select(key)
    return append_commit(spark, insert_only_rows(source, existing, key), target, commit_id)
