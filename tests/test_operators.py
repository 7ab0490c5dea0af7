"""Quality rules, insert-only merge, replay-safe commits, publishing, compaction."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tideline.functions.clean import utc_date
from tideline.operators.runlog import load_history
from tideline.operators.tables import (
    append_commit, compact, compact_published, file_stats, insert_only_rows, merge_insert_only, publish_table,
    read_commits, table_metadata,
)
from tideline.workspace import run_folder


def test_insert_only_merge_semantics(spark):
    source = spark.createDataFrame([(None, 1), ("a", 2), ("b", 3), ("b", 4)], "uuid string, v int")
    target = spark.createDataFrame([(None,), ("a",)], "uuid string")
    got = sorted((r.uuid or "", r.v) for r in insert_only_rows(source, target, "uuid").collect())
    assert got == [("", 1), ("b", 3), ("b", 4)]
    null_safe = sorted((r.uuid or "", r.v) for r in insert_only_rows(source, target, "uuid", null_safe=True).collect())
    assert null_safe == [("b", 3), ("b", 4)]


def test_merge_twice_adds_only_null_keys_and_replay_is_a_no_op(spark):
    target = run_folder(spark, "test-merge") + "/t"
    schema = spark.createDataFrame([], "uuid string, v int").schema
    source = spark.createDataFrame([(None, 1), ("a", 2), ("b", 3)], schema)
    append_commit(spark, spark.createDataFrame([("a", 0)], schema), target, "initial")
    assert merge_insert_only(spark, source, target, schema, "uuid", "m1")
    assert not merge_insert_only(spark, source, target, schema, "uuid", "m1")  # replayed commit
    assert read_commits(spark, target, schema).count() == 3
    assert merge_insert_only(spark, source, target, schema, "uuid", "m2")
    rows = read_commits(spark, target, schema).collect()
    assert sorted((r.uuid or "", r.v) for r in rows) == [("", 1), ("", 1), ("a", 0), ("b", 3)]


def test_load_history_numbers_every_write_of_a_large_log_once(spark):
    n = 600_000
    details = F.format_string('{"flow_progress":{"status":"COMPLETED","metrics":{"num_output_rows":%d}}}', "id")
    log = spark.range(0, n, 1, 12).select(
        F.timestamp_seconds(1_700_000_000 + F.col("id") * 7919 % 5_000_011).alias("timestamp"),
        F.lit("flow_progress").alias("event_type"), details.alias("details"),
        F.struct(F.col("id").cast("string").alias("update_id"), F.lit("t").alias("dataset_name")).alias("origin"))
    got = load_history(log, "t")
    bounds = got.agg(F.count("*"), F.count_distinct("version"), F.min("version"), F.max("version"),
                     F.count_distinct("rows_written")).first()
    assert tuple(bounds) == (n, n, 1, n, n)
    later = got.join(got.select(F.col("version").alias("v"), F.col("written_at").alias("w")), F.col("v") == F.col("version") + 1)
    assert later.where("w < written_at").count() == 0


def test_published_table_follows_its_data(spark):
    base = run_folder(spark, "test-publish")
    old, new = "id long, p string", "id long, plan string, p string"
    spark.createDataFrame([(1, "a")], old).write.partitionBy("p").parquet(f"{base}/old")
    spark.createDataFrame([(2, "x", "a")], new).write.partitionBy("p").parquet(f"{base}/new")
    for schema, folder in ((old, "old"), (new, "new")):
        publish_table(spark, "follows_data", spark.createDataFrame([], schema).schema, f"{base}/{folder}", ["p"], "c", "raw")
    assert [(r.id, r.plan, r.p) for r in spark.table("follows_data").collect()] == [(2, "x", "a")]
    more = spark.createDataFrame([(3, "y", "b")], new)
    more.write.mode("append").partitionBy("p").parquet(f"{base}/new")
    publish_table(spark, "follows_data", more.schema, f"{base}/new", ["p"], "c", "raw")
    assert sorted(r.id for r in spark.table("follows_data").collect()) == [2, 3]


def test_compacting_a_published_table_moves_its_name(spark):
    base = run_folder(spark, "test-move")
    rows = spark.range(60).selectExpr("id", "if(id % 3 = 0, null, concat('p', id % 3)) AS p")
    rows.repartition(6).write.partitionBy("p").parquet(f"{base}/old")
    publish_table(spark, "moves", rows.schema, f"{base}/old", ["p"], "Today's \\ rows", "silver")
    before = sorted(map(str, spark.table("moves").collect()))
    compact_published(spark, "moves", f"{base}/new")
    assert sorted(map(str, spark.table("moves").collect())) == before and len(before) == 60
    assert {r.files for r in file_stats(spark.table("moves"), ["p"]).collect()} == {1}
    about = table_metadata(spark, "moves")
    assert (about["comment"], about["quality"], about["partition_columns"]) == ("Today's \\ rows", "silver", ["p"])
    assert f"{base}/new".removeprefix("file:") in about["definition"]


def test_days_of_far_dates(spark):
    ends = spark.sql("SELECT timestamp'9999-12-31 23:59:59.999999' AS t UNION ALL SELECT timestamp'1969-12-31 23:59:59.999999'")
    assert sorted(str(r[0]) for r in ends.select(utc_date(F.col("t"))).collect()) == ["1969-12-31", "9999-12-31"]


def test_compaction_keeps_rows_and_reduces_files(spark):
    base = run_folder(spark, "test-compact")
    df = spark.range(0, 2000).select((F.col("id") % 3).cast("string").alias("p"), F.col("id"))
    df.repartition(20).write.partitionBy("p").parquet(f"{base}/src")
    src = spark.read.parquet(f"{base}/src")
    compact(src, ["p"], f"{base}/dst", target_file_bytes=1 << 20)
    dst = spark.read.parquet(f"{base}/dst")
    assert sorted(map(tuple, src.collect())) == sorted(map(tuple, dst.collect()))
    before = {r.p: r.files for r in file_stats(src, ["p"]).collect()}
    after = {r.p: r.files for r in file_stats(dst, ["p"]).collect()}
    assert all(after[p] == 1 and before[p] > 1 for p in before)


def test_interrupted_commit_is_never_read(spark):
    target = run_folder(spark, "test-interrupted") + "/t"
    schema = spark.createDataFrame([], "uuid string, v int").schema
    rows = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    # Data of an attempt whose commit was never recorded, as if the writer died.
    rows.withColumn("_commit", F.lit("c1.dead")).write.partitionBy("_commit").parquet(target)
    assert read_commits(spark, target, schema).count() == 0
    assert append_commit(spark, rows, target, "c1")
    assert not append_commit(spark, rows, target, "c1")
    assert sorted((r.uuid, r.v) for r in read_commits(spark, target, schema).collect()) == [("a", 1), ("b", 2)]


def test_compaction_splits_a_hot_partition(spark):
    base = run_folder(spark, "test-compact-hot")
    hot = spark.range(0, 20000).select(F.lit("hot").alias("p"), F.col("id"), F.sha2(F.col("id").cast("string"), 256).alias("pad"))
    cold = spark.range(0, 50).select(F.lit("cold").alias("p"), F.col("id"), F.lit("x").alias("pad"))
    hot.unionByName(cold).repartition(30).write.partitionBy("p").parquet(f"{base}/src")
    src = spark.read.parquet(f"{base}/src")
    before = {r.p: r for r in file_stats(src, ["p"]).collect()}
    target = 200 * 1024
    compact(src, ["p"], f"{base}/dst", target_file_bytes=target)
    dst = spark.read.parquet(f"{base}/dst")
    after = {r.p: r for r in file_stats(dst, ["p"]).collect()}
    assert after["cold"].files == 1 and after["cold"].rows == 50
    assert 1 < after["hot"].files <= 1 + before["hot"].bytes // target
    assert after["hot"].rows == 20000 and dst.count() == src.count()


def test_a_large_null_partition_compacts_into_several_files(spark):
    base = run_folder(spark, "test-compact-null")
    df = spark.range(0, 200_000).select(F.when(F.col("id") % 100 == 0, "a").alias("p"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    df.repartition(6).write.partitionBy("p").parquet(f"{base}/src")
    compact(spark.read.parquet(f"{base}/src"), ["p"], f"{base}/dst", target_file_bytes=1 << 20)
    dst = spark.read.parquet(f"{base}/dst")
    files = {r.p: r.files for r in file_stats(dst, ["p"]).collect()}
    assert files["a"] == 1 and files[None] > 3 and dst.select("v").distinct().count() == 200_000
