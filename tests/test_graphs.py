"""Persons and failure impact against plain-Python searches, on made-up events and run logs."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from tideline.operators.graph import connected_components, distances
from tideline.operators.identity import ID_COLUMNS, person_identity
from tideline.operators.impact import failure_impact
from tideline.plans import tracking
from tests.helpers import assert_same_rows


def persons(rows) -> list[tuple]:
    """(id_kind, id, person_id, person_members) by merging sets of ids row by row."""
    group = {}
    for row in set(rows):
        members = {f"{kind}:{value}" for kind, value in zip(ID_COLUMNS, row) if value is not None}
        merged = members.union(*(group.get(m, set()) for m in members)) if members else set()
        group.update({m: merged for m in merged})
    return [(*m.split(":", 1), min(all_of), len(all_of)) for m, all_of in group.items()]


def test_persons(spark):
    pick = random.Random(3)
    rows = [(f"d{i}", None, f"a{i + 1}") for i in range(40)] + [(f"d{i + 1}", None, f"a{i + 1}") for i in range(40)]
    rows += [("hub", f"u{i}", None) for i in range(300)] + [("", "x:y", None), ("u1", None, None), (None, None, None), (None, "é", "z")] * 2
    rows += [tuple(pick.choice([None, f"r{pick.randrange(90)}"]) for _ in range(3)) for _ in range(60)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ID_COLUMNS.values()))
    assert_same_rows(person_identity(df).collect(), persons(rows))
    assert person_identity(df.limit(0)).count() == 0


def test_persons_of_tracking_lines(spark, sf0001):
    from tideline.sources.tables import clean_table, load_lines
    columns = list(ID_COLUMNS.values())
    rows = clean_table(load_lines(spark, sf0001, "tracking_lines"), columns).select(*columns).distinct().collect()
    assert_same_rows(tracking.person_identity(spark, sf0001).collect(), persons(map(tuple, rows)))


def test_components_and_distances(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(200, 260)}}
    reads = spark.createDataFrame([(1, "a", "b"), (1, "b", "c"), (1, "c", "a"), (1, "a", "c"), (2, "a", "z")],
                                  "g long, source string, target string")
    starts = spark.createDataFrame([(1, "a"), (1, "c"), (3, "a")], "g long, start string")
    assert {tuple(r) for r in distances(starts, reads, "g").collect()} == {
        (1, "a", "a", 0), (1, "a", "b", 1), (1, "a", "c", 1), (1, "c", "c", 0), (1, "c", "a", 1), (1, "c", "b", 2), (3, "a", "a", 0)}


def impact(log) -> list[tuple]:
    """The report by a search from each failed dataset."""
    def field(row, *path):
        try:
            found = json.loads(row["details"])
            for name in path:
                found = found[name]
            return found
        except (KeyError, TypeError, ValueError):
            return None

    progress = [(r, field(r, "flow_progress", "status")) for r in log if r["event_type"] == "flow_progress"]
    first, reads = {}, {}
    for r, status in progress:
        o = r["origin"]
        if status == "FAILED" and o["update_id"] is not None and o["dataset_name"] is not None:
            at = (r["timestamp"], o["pipeline_id"], o["pipeline_name"])
            first[o["update_id"], o["dataset_name"]] = min(at, first.get((o["update_id"], o["dataset_name"]), at))
    for r in log:
        if r["event_type"] == "flow_definition":
            for source in field(r, "flow_definition", "input_datasets") or []:
                reads.setdefault((r["origin"]["update_id"], source), set()).add(field(r, "flow_definition", "output_dataset"))
    found = []
    for (update, dataset), (at, pipeline, name) in first.items():
        later = [r["timestamp"] for r, status in progress if status == "COMPLETED" and r["timestamp"] > at
                 and r["origin"]["pipeline_id"] == pipeline and r["origin"]["dataset_name"] == dataset]
        steps, last = {dataset: 0}, {dataset}
        while last:
            last = {t for d in last for t in reads.get((update, d), ())} - set(steps)
            steps.update(dict.fromkeys(last, max(steps.values()) + 1))
        found += [(name, update, dataset, d, n, at, min(later, default=None)) for d, n in steps.items()]
    return found
