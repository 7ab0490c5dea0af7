"""Files that a backlog load leaves per partition. The events written here are made up for the tests."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tideline.operators.tables import file_stats
from tideline.streaming.ingest import IngestPaths, RawIngest, read_raw
from tideline.streaming.silver import PipelinePaths, bronze_silver
from tideline.workspace import run_folder

KEYS = ["app", "event_type"]


def _landing(spark, files: int) -> str:
    """Files that each bring all partitions rows; app 1 has most of them, and each file a bad line."""
    base = run_folder(spark, "t-sizing").removeprefix("file:")
    os.makedirs(f"{base}/landing")
    for i in range(files):
        lines = [json.dumps({"uuid": f"{i}-{j}", "app": "1" if j % 10 else None, "event_type": "view" if j % 7 else "tap",
                             "city": f"{i * j}"}) for j in range(200)]
        path = f"{base}/landing/f{i}.json"
        with open(path, "w") as out:
            out.write("\n".join([*lines, lines[0], "", f"{{cut {i}"]))
        os.utime(path, (1000 + i, 1000 + i))
    return base


def _ingest(spark, base: str, name: str, **options) -> RawIngest:
    return RawIngest(spark, IngestPaths(f"{base}/landing", f"{base}/{name}", f"{base}/{name}-checkpoint"), **options)


def test_one_file_per_partition_and_increment(spark):
    base = _landing(spark, files=6)
    plain = _ingest(spark, base, "plain", max_files_per_trigger=None)
    plain.run_available_now()
    sized = _ingest(spark, base, "sized", max_files_per_trigger=3, target_file_bytes=1 << 27)
    assert len([b for b in sized.run_available_now().batches if b["observed_rows"]]) == 2
    assert_same_rows(sized.table().collect(), plain.table().collect())
    stats = file_stats(sized.table(), KEYS).collect()
    assert len(stats) == 5 and {r.files for r in stats} == {2}
    sized.run_available_now()
    assert_same_rows(file_stats(sized.table(), KEYS).collect(), stats)


def test_large_partitions_get_more_files(spark):
    base = _landing(spark, files=4)
    plain = _ingest(spark, base, "plain", max_files_per_trigger=None)
    plain.run_available_now()
    sized = _ingest(spark, base, "sized", max_files_per_trigger=4, target_file_bytes=1500)
    sized.run_available_now()
    assert_same_rows(sized.table().collect(), plain.table().collect())
    files = {(r.app, r.event_type): (r.files, r.bytes) for r in file_stats(sized.table(), KEYS).collect()}
    assert files["1", "view"][0] > 1 and files[None, "tap"][0] == 1
    assert all(count <= 1 + size / 1500 for count, size in files.values())


def test_empty_landing_folder(spark):
    base = _landing(spark, files=0)
    sized = _ingest(spark, base, "sized", max_files_per_trigger=3, target_file_bytes=1 << 27)
    sized.run_available_now()
    assert sized.table().where(F.col("app").isNotNull()).count() == 0


def test_two_hop_load_leaves_few_files(spark):
    base = _landing(spark, files=6)
    cost = "spark.sql.files.openCostInBytes"
    usual = spark.conf.get(cost)
    spark.conf.set(cost, spark.conf.get("spark.sql.files.maxPartitionBytes"))  # each landing file is a task
    try:
        paths = PipelinePaths(f"{base}/landing", f"{base}/pipeline")
        bronze_silver(spark, paths, bronze_name="few_files_bronze", silver_name="few_files_silver")
    finally:
        spark.conf.set(cost, usual)
    raw = read_raw(spark, paths.bronze)
    plain = _ingest(spark, base, "plain", max_files_per_trigger=None)
    plain.run_available_now()
    assert_same_rows(raw.collect(), plain.table().where("uuid IS NOT NULL").collect())
    assert {r.files for r in file_stats(raw, KEYS).collect()} == {1}
