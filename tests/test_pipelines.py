"""Two-hop pipeline, run log, table metadata, listed slices and per-folder typed ingest.

All events and export lines written here are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from tideline.streaming.dialer import FolderIngest, ingest_many, load_summary
from tideline.streaming.silver import bronze_silver
from tideline.workspace import run_folder


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _write(folder, name, lines, mtime):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("".join(f"{line}\n" for line in lines))
    os.utime(path, (mtime, mtime))


def _event(uuid, app="7", event_type="view"):
    return json.dumps({"uuid": uuid, "app": app, "event_type": event_type,
                       "event_time": "2024-05-02 08:00:00",
                       "user_properties": {"entrance_uri": "/?utm_source=news"}})


def test_typed_folder_ingest(spark):
    base = _local(run_folder(spark, "t-dialer"))
    root = os.path.join(base, "exports")
    _write(root, "exports/dialer/Calls/Calls_1.json",
           ['{"Id": 1, "Talk": 10, "Ok": true, "Meta": {"a": 1}}', '{"Id": 2, "Talk": 2.5, "Ok": false}', '{"Id": 3'],
           1000)
    _write(root, "exports/dialer/Calls/Calls_2.json", ['{"Id": 4, "Talk": 1, "Phone": "5551234"}'], 2000)
    ing = FolderIngest("Calls", f"{root}/exports/dialer/Calls", f"{base}/tables/Calls", f"{base}/ckpt/Calls")
    ingest_many(spark, [ing])
    types = dict((f.name, f.dataType.simpleString()) for f in ing.schema(spark).fields)
    assert types == {"Id": "bigint", "Meta": "struct<a:bigint>", "Ok": "boolean", "Phone": "string",
                     "Talk": "double", "_corrupt_record": "string"}
    summary = load_summary(spark, [ing]).first()
    assert (summary.rows, summary.files, summary.corrupt_rows) == (4, 2, 1)
    corrupt = ing.read(spark).where(F.col("_corrupt_record").isNotNull()).first()
    assert corrupt.Id is None and corrupt._corrupt_record == '{"Id": 3'


def test_typed_folder_ingest_widens(spark):
    base = _local(run_folder(spark, "t-dialer-widen"))
    root = os.path.join(base, "exports")
    _write(root, "exports/dialer/Calls/Calls_1.json", ['{"Id": 1, "Talk": 10}'], 1000)
    ing = FolderIngest("Calls2", f"{root}/exports/dialer/Calls", f"{base}/tables/Calls", f"{base}/ckpt/Calls")
    ingest_many(spark, [ing])
    _write(root, "exports/dialer/Calls/Calls_2.json", ['{"Id": 2, "Talk": 5, "Url": "x"}'], 2000)
    ingest_many(spark, [ing])
    rows = {r.Id: r for r in ing.read(spark).collect()}
    assert set(rows) == {1, 2} and rows[2].Url == "x" and rows[1].Url is None
    assert dict((f.name, f.dataType.simpleString()) for f in ing.schema(spark).fields)["Talk"] == "bigint"


def test_many_new_fields_cost_one_restart(spark):
    from tideline.sources.files import write_text_file
    from tideline.streaming.ingest import IngestPaths, RawIngest
    base = run_folder(spark, "test-widening")
    write_text_file(spark, f"{base}/in/1.json", '{"uuid":"a","app":"1","event_type":"x"}\n')
    ingest = RawIngest(spark, IngestPaths(f"{base}/in", f"{base}/raw", f"{base}/checkpoint"))
    assert ingest.run_available_now().restarts == 0
    lines = [f'{{"uuid":"b{i}","app":"1","event_type":"x","new{i}":{i}}}' for i in range(8)]
    write_text_file(spark, f"{base}/in/2.json", "\n".join([*lines, '{"junk":1} trailing']) + "\n")
    assert ingest.run_available_now().restarts == 1
    table = ingest.table()
    assert table.count() == 10 and "junk" not in table.columns and {f"new{i}" for i in range(8)} <= set(table.columns)
