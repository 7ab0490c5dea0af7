"""Incremental ingest, schema widening, replay safety and slice merges on small landing folders.

The events written here are made up for the tests.
"""

from __future__ import annotations

import gzip
import json
import os
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from tideline.streaming.dialer import FolderIngest, ingest_many, load_summary
from tideline.streaming.ingest import IngestPaths, RawIngest, load_schema
from tideline.workspace import run_folder


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _event(uuid, app="7", event_type="view", **extra):
    return json.dumps({"uuid": uuid, "app": app, "event_type": event_type,
                       "event_time": "2024-05-02 08:00:00", **extra})


def _write(folder, name, lines, mtime, gz=False):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "".join(f"{line}\n" for line in lines).encode()
    with open(path, "wb") as fh:
        fh.write(gzip.compress(data) if gz else data)
    os.utime(path, (mtime, mtime))
    return path


def _ingest(spark, job, **kw):
    base = _local(run_folder(spark, job))
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    return landing, RawIngest(spark, IngestPaths(landing, f"{base}/raw", f"{base}/ckpt"), **kw)


def test_ingest_once_rerun_and_widen(spark):
    landing, ingest = _ingest(spark, "t-ingest")
    _write(landing, "a/one #1.json", [_event("u1"), _event("u2", app=7), "", "{cut"], 1000)
    _write(landing, "a/two.json.gz", [_event("u3", event_type="Click ")], 2000, gz=True)
    _write(landing, "a/empty.json", [], 1500)
    _write(landing, "a/_SUCCESS_1", ["ignored"], 2500)
    first = ingest.run_available_now()
    raw = ingest.table()
    assert raw.count() == 4
    assert raw.where(F.col("_corrupt_record") == "{cut").count() == 1
    assert {r.app for r in raw.collect()} == {"7", None}
    assert raw.where(F.col("event_type") == "Click ").count() == 1
    assert {os.path.basename(_local(r.input_file_name)) for r in raw.collect()} == {"one%20%231.json", "two.json.gz"}
    assert sum(b["observed_rows"] or 0 for b in first.batches) == 4

    again = ingest.run_available_now()
    assert ingest.table().count() == 4 and sum(b["observed_rows"] or 0 for b in again.batches) == 0

    _write(landing, "b/three.json", [_event("u4", plan="gold")], 3000)
    widened = ingest.run_available_now()
    raw = ingest.table()
    assert widened.restarts >= 1
    assert raw.count() == 5 and "plan" in raw.columns
    assert raw.where(F.col("plan").isNotNull()).count() == 1
    schema = load_schema(spark, ingest.paths)
    assert schema.added_in_run["plan"] == 3 and schema.added_in_run["uuid"] == 1


def test_any_field_name_is_loaded(spark):
    landing, ingest = _ingest(spark, "t-names")
    _write(landing, "a/1.json", [_event("u1", City="upper", **{"utm.source": "mail"})], 1000)
    ingest.run_available_now()
    new = [_event(f"v{i}", **{f"new{i}": str(i)}) for i in range(8)]
    _write(landing, "a/2.json", [_event("u2", city="lower", CITY="all", _corrupt_record="own"), *new,
                                 '{"unseen": 1} junk'], 2000)
    assert ingest.run_available_now().restarts == 1
    raw = ingest.table()
    rows = {r["uuid"]: r for r in raw.collect()}
    assert raw.count() == len(rows) == 11 and "unseen" not in raw.columns
    assert (rows["u1"]["City_2"], rows["u1"]["utm.source"], rows["u1"]["city"]) == ("upper", "mail", None)
    assert (rows["u2"]["city"], rows["u2"]["CITY_3"], rows["u2"]["_corrupt_record_2"]) == ("lower", "all", "own")
    assert rows["v7"]["new7"] == "7" and rows["u2"]["_corrupt_record"] is None
    assert rows[None]["_corrupt_record"] == '{"unseen": 1} junk'


def test_typed_folder_keeps_lines_that_do_not_fit(spark):
    base = _local(run_folder(spark, "t-typed"))
    ingest = FolderIngest("TypedCalls", f"{base}/in", f"{base}/table", f"{base}/ckpt")
    _write(f"{base}/in", "1.json", ['{"Id":1,"Talk":3}'], 1000)
    ingest_many(spark, [ingest])
    _write(f"{base}/in", "2.json", ['{"Id":9,"Talk":3} junk', '{"Id":2,"Talk":2.5}', "[1]"], 2000)
    ingest_many(spark, [ingest])
    rows = {(r.Id, r.Talk, r._corrupt_record, r._misfit_record) for r in ingest.read(spark).collect()}
    assert rows == {(1, 3, None, None), (None, None, '{"Id":9,"Talk":3} junk', None),
                    (2, None, None, '{"Id":2,"Talk":2.5}'), (None, None, "[1]", None)}
    assert load_summary(spark, [ingest]).first().corrupt_rows == 2


def test_replay_after_crash_adds_no_rows(spark):
    landing, ingest = _ingest(spark, "t-replay")
    _write(landing, "x/1.json", [_event("u1"), _event("u2")], 1000)
    _write(landing, "x/2.json", [_event("u3")], 2000)
    ingest.run_available_now()
    commits = os.path.join(_local(ingest.paths.stream_dir), "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    # Forget that the last batch was committed, as if the run died after writing it.
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    ingest.run_available_now()
    assert ingest.table().count() == 3


def test_interval_run_picks_up_new_files(spark):
    landing, ingest = _ingest(spark, "t-interval")
    _write(landing, "x/1.json", [_event("u1")], 1000)
    run = ingest.start(processing_time="1 second")
    ingest.process_all_available()
    _write(landing, "x/2.json", [_event("u2", plan="p")], 2000)
    ingest.process_all_available()
    ingest.stop(run)
    raw = ingest.table()
    assert raw.count() == 2 and raw.where(F.col("plan") == "p").count() == 1


def test_readers_ignore_a_schema_that_is_being_written(spark):
    landing, ingest = _ingest(spark, "t-half-schema")
    _write(landing, "x/1.json", [_event("u1")], 1000)
    ingest.run_available_now()
    half = os.path.join(_local(ingest.paths.schema_dir), "v000900")
    os.makedirs(os.path.join(half, "_temporary"))
    assert [r.uuid for r in ingest.table().collect()] == ["u1"]
    _write(landing, "x/2.json", [_event("u2", plan="p")], 2000)
    assert ingest.run_available_now().restarts == 1
    assert {r.uuid: r.plan for r in ingest.table().collect()} == {"u1": None, "u2": "p"}


def test_interval_run_stays_up_after_a_new_field(spark):
    landing, ingest = _ingest(spark, "t-stays-up", query_name="stays_up")
    _write(landing, "x/1.json", [_event("u1")], 1000)
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(ingest.run_on_interval, "1 second")
        try:
            for n, extra in [(1, {}), (2, {"plan": "p"}), (3, {})]:
                _write(landing, f"x/{n}.json", [_event(f"u{n}", **extra)], 1000 * n)
                deadline = time.time() + 60
                while ingest.table().count() < n and not running.done() and time.time() < deadline:
                    time.sleep(0.5)
        finally:  # the run never ends by itself, whatever went wrong above
            deadline = time.time() + 60
            while not running.done() and time.time() < deadline:
                for query in spark.streams.active:
                    if query.name == "stays_up":
                        query.stop()
                time.sleep(0.5)
    assert running.result(60).restarts == 1
    assert {r.uuid: r.plan for r in ingest.table().collect()} == {"u1": None, "u2": "p", "u3": None}
