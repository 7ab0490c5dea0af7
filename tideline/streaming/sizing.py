"""Few, well-sized files for a partitioned table that a stream writes.

Without help, every task of an increment writes a file into each partition it has rows of.
Here an increment's rows are first shuffled by the partition columns, so one task, and one
file, holds a partition's rows. A partition too large for one file is cut into several
parts by a hash of the row, each its own task and file.

How many parts a partition needs is worked out once, before the first run, from the JSON
text that the landing folder holds for it. Only partitions that need more than one part are
saved, next to the stream's checkpoint. An increment has at most one of them for every
`target_file_bytes` that it stores, so the saved table stays small, and Spark broadcasts it
only while its measured size allows that.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.json_lines import is_blank, object_fields
from tideline.sources.files import list_names, path_exists

#: Parquet bytes that one byte of JSON tracking text becomes: 0.11 to 0.13 where measured. Set it
#: low rather than high, as a high value gives more and smaller files than asked for.
STORED_SHARE = 0.1


def file_counts(spark: SparkSession, folder: str, partition_columns: list[str], target_file_bytes: int,
                max_files_per_trigger: int | None, stored_share: float = STORED_SHARE) -> DataFrame:
    """Partitions of which an average increment stores more than one file's worth, with their `_files`.

    Reads every data file of the landing folder, but of each line only the partition fields and
    the length. Lines that are not one JSON object belong to the partition of NULLs.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(folder)
    landed = len(text.inputFiles())
    increments = max(1, -(-landed // max_files_per_trigger)) if max_files_per_trigger else 1
    _, fields = object_fields(F.col("value"), partition_columns)
    lines = text.where(~is_blank(F.col("value"))).select(fields.alias("_of"), F.octet_length("value").alias("_bytes"))
    sizes = lines.select(*[F.col("_of").getField(c).alias(c) for c in partition_columns], "_bytes") \
        .groupBy(*partition_columns).agg(F.sum("_bytes").alias("_bytes"))
    stored = F.col("_bytes") * F.lit(stored_share / increments)
    return sizes.select(*partition_columns, (F.floor(stored / F.lit(target_file_bytes)) + 1).cast("int").alias("_files")) \
        .where(F.col("_files") > 1)


def _saved(spark: SparkSession, saved_dir: str) -> str | None:
    """The first version that was written as a whole."""
    whole = [n for n in sorted(list_names(spark, saved_dir)) if path_exists(spark, f"{saved_dir}/{n}/_SUCCESS")]
    return f"{saved_dir}/{whole[0]}" if whole else None


def prepare_file_counts(spark: SparkSession, folder: str, partition_columns: list[str], saved_dir: str,
                        target_file_bytes: int, max_files_per_trigger: int | None) -> None:
    """Work out and save the parts of large partitions, unless an earlier run has done so."""
    if _saved(spark, saved_dir) or not path_exists(spark, folder):
        return
    counts = file_counts(spark, folder, partition_columns, target_file_bytes, max_files_per_trigger)
    counts.write.parquet(f"{saved_dir}/v{len(list_names(spark, saved_dir)):06d}")


def gathered_by_partition(rows: DataFrame, partition_columns: list[str], saved_dir: str) -> DataFrame:
    """`rows`, shuffled so that each partition's rows lie in one task, or in as many as it needs files."""
    spark = rows.sparkSession
    saved = _saved(spark, saved_dir)
    counts = spark.read.parquet(saved) if saved else None
    if counts is None or counts.isEmpty():
        return rows.repartition(*partition_columns)
    large = counts.select(*[F.col(c).alias(f"_of_{c}") for c in partition_columns], "_files")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in partition_columns])
    columns = [F.col("`" + c.replace("`", "``") + "`") for c in rows.columns]
    part = F.pmod(F.xxhash64(*columns), F.coalesce("_files", F.lit(1)))
    cut = rows.join(large, same, "left").select(*columns, part.alias("_part"))
    # With its number of tasks given, adaptive execution does not merge the parts into one task again.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return cut.repartition(tasks, *partition_columns, "_part").drop("_part")
