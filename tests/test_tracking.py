"""Tracking jobs against brute-force Python over the same lines (sf0.01 and odd tables)."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tideline.functions.clean import CLEAN_COLUMNS, RAW_FIELDS, TIME_FIELDS
from tideline.plans import tracking
from tideline.sources.tables import clean_table, load_lines

FOLDERS = ["sf0.01", "odd"]
UTC = dt.timezone.utc
TS = re.compile(r"^\s*((?!0000)\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\s*$")


def _text(v):
    """A parsed JSON value as raw text: strings as is, others as compact JSON."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _obj(line):
    try:
        dec = json.JSONDecoder()
        s = line.strip()
        obj, end = dec.raw_decode(s)
        return obj if end == len(s) and isinstance(obj, dict) else None
    except ValueError:
        return None


def _ts(text):
    if text is None:
        return None
    m = TS.match(text)
    if not m:
        return None
    frac = (m.group(3) or ".0")[1:].ljust(6, "0")
    try:
        base = dt.datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S").replace(
            microsecond=int(frac))
    except ValueError:
        return None
    zone = m.group(4)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        base -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base


def _utm(uri, p):
    if uri is None:
        return "direct"
    m = re.search(rf"utm_{p}=([^&|$]+)", uri)
    return m.group(1) if m else "direct"


def _paying(v):
    if v is None:
        return None
    t = v.strip().lower()
    return True if t in {"t", "true", "y", "yes", "1"} else False if t in {"f", "false", "n", "no", "0"} else None


def _prop(bag, key):
    o = _obj(bag) if bag is not None else None
    return None if o is None else _text(o.get(key))


def _clean(obj):
    raw = {f: _text(obj.get(f)) for f in RAW_FIELDS}
    out = []
    for f in RAW_FIELDS[:38]:
        out.append(f if f in ("$schema", "$insert_id") else raw[f])
    uri = _prop(raw["user_properties"], "entrance_uri")
    out += [_utm(uri, p) for p in ["source", "medium", "campaign", "content", "term"]]
    out.append(_prop(raw["event_properties"], "house_id"))
    out.append(_paying(raw["paying"]))
    out.append(raw["is_attribution_event"])
    out += [_ts(raw[f]) for f in TIME_FIELDS]
    return out


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    table = pq.read_table(f"{folder}/tracking_lines.parquet").to_pylist()
    objs = [(r, _obj(r["line"])) for r in table]
    return folder, table, objs


def _json_cols(row):
    """Nested JSON text compared as JSON."""
    out = list(row)
    for i, name in enumerate(CLEAN_COLUMNS):
        v = out[i]
        if isinstance(v, str) and v[:1] in "[{":
            try:
                out[i] = json.dumps(json.loads(v), sort_keys=True)
            except ValueError:
                pass
    return out


def test_clean_events(spark, case):
    folder, _, objs = case
    expected = [_json_cols(_clean(o)) for _, o in objs if o is not None]
    got = [_json_cols(list(r)) for r in tracking.clean_events(spark, folder).collect()]
    assert_same_rows(got, expected)


def test_event_timestamps(spark, case):
    folder, _, objs = case
    rows = []
    for f in TIME_FIELDS:
        texts = [_text(o.get(f)) for _, o in objs if o is not None]
        parsed = [p for p in (_ts(t) for t in texts) if p is not None]
        rows.append((f, sum(t is not None for t in texts), len(parsed),
                     min(parsed) if parsed else None, max(parsed) if parsed else None))
    assert_same_rows(tracking.event_timestamps(spark, folder).collect(), rows)


def test_paying_and_house(spark, case):
    folder, _, objs = case
    paying = Counter(_text(o.get("paying")) for _, o in objs if o is not None)
    assert_same_rows(tracking.paying_flag(spark, folder).collect(),
                     [(k, _paying(k), n) for k, n in paying.items()])
    house = Counter(_prop(_text(o.get("event_properties")), "house_id") for _, o in objs if o is not None)
    assert_same_rows(tracking.house_id_property(spark, folder).collect(), list(house.items()))


def test_corrupt_lines(spark, case):
    folder, table, _ = case
    bad = [(r["file_path"], r["line_no"], r["line"], len(r["line"])) for r in table
           if r["line"].strip() and _obj(r["line"]) is None]
    assert_same_rows(tracking.corrupt_lines_quarantine(spark, folder).collect(), bad)


def test_string_schema(spark, case):
    folder, _, objs = case
    keys = Counter(k for _, o in objs if o is not None for k in set(o))
    assert_same_rows(tracking.infer_string_schema(spark, folder).collect(),
                     [(k, "string", n) for k, n in keys.items()])


def _clean_table(objs):
    return [dict(zip(CLEAN_COLUMNS, _clean(o))) for _, o in objs if o is not None and o.get("uuid") is not None]


def _day(ts):
    return None if ts is None else ts.date()


def test_distinct_and_daily(spark, case):
    folder, _, objs = case
    rows = _clean_table(objs)
    per_app = defaultdict(set)
    for r in rows:
        per_app[r["id_app"]].add(r["uuid"])
    expected = [(a, len(u)) for a, u in per_app.items()]
    got = tracking.distinct_events_by_app(spark, folder).collect()
    assert_same_rows(got, expected)
    assert [r.distinct_events for r in got] == sorted([n for _, n in expected], reverse=True)
    days = Counter(_day(r["ts_event"]) for r in rows if r["ts_event"] is not None)
    avg = tracking.avg_daily_rows(spark, folder).first()
    assert (avg.days, avg.rows_in_days) == (len(days), sum(days.values()))
    assert avg.avg_rows_per_day == pytest.approx(sum(days.values()) / len(days))


def test_first_touch_and_sessions(spark, case):
    folder, _, objs = case
    rows = _clean_table(objs)
    best = {}
    for r in rows:
        if r["id_user"] is None or r["ts_event"] is None:
            continue
        key = (r["ts_event"], r["uuid"])
        if r["id_user"] not in best or key < best[r["id_user"]][0]:
            best[r["id_user"]] = (key, r)
    expected = [(u, k[0], r["up_utm_source"], r["up_utm_medium"], r["up_utm_campaign"])
                for u, (k, r) in best.items()]
    assert_same_rows(tracking.first_touch_attribution(spark, folder).collect(), expected)

    sessions = defaultdict(list)
    for r in rows:
        if r["id_device"] is not None and r["id_session"] is not None and r["id_session"] != "-1":
            sessions[(r["id_device"], r["id_session"])].append(r)
    exp = []
    for (d, s), rs in sessions.items():
        times = [r["ts_event"] for r in rs if r["ts_event"] is not None]
        lo, hi = (min(times), max(times)) if times else (None, None)
        exp.append((d, s, len({r["uuid"] for r in rs}), lo, hi,
                    None if lo is None else (hi - lo).total_seconds(), len({r["event_type"] for r in rs})))
    assert_same_rows(tracking.session_summary(spark, folder).collect(), exp)


def test_paying_users_and_houses(spark, case):
    folder, _, objs = case
    rows = _clean_table(objs)
    active, paying = defaultdict(set), defaultdict(set)
    for r in rows:
        if r["id_user"] is None:
            continue
        key = (_day(r["ts_event"]), r["id_app"])
        active[key].add(r["id_user"])
        if r["is_paying"] is True:
            paying[key].add(r["id_user"])
    assert_same_rows(tracking.paying_users_daily(spark, folder).collect(),
                     [(d, a, len(u), len(paying[(d, a)])) for (d, a), u in active.items()])
    views, viewers = defaultdict(set), defaultdict(set)
    for r in rows:
        if r["event_type"] == "listing_page_viewed" and r["ep_house_id"] is not None:
            key = (_day(r["ts_event"]), r["ep_house_id"])
            views[key].add(r["uuid"])
            if r["id_device"] is not None:
                viewers[key].add(r["id_device"])
    assert_same_rows(tracking.house_views_daily(spark, folder).collect(),
                     [(d, h, len(v), len(viewers[(d, h)])) for (d, h), v in views.items()])


def test_duplicate_events_law(spark, case):
    folder, _, objs = case
    got = tracking.duplicate_events_report(spark, folder).collect()
    for r in got:
        assert r.lines == r.bad_lines + r.null_uuid_lines + r.seen_before + r.repeats_in_file + r.new_events
    distinct = {o["uuid"] for _, o in objs if o is not None and o.get("uuid") is not None}
    assert sum(r.new_events for r in got) == len(distinct)


def test_approximations_within_bounds(spark, case):
    folder, _, objs = case
    exact = {r.id_app: r.distinct_events for r in tracking.distinct_events_by_app(spark, folder).collect()}
    approx = {r.id_app: r.approx_events for r in tracking.approx_distinct_events_by_app(spark, folder).collect()}
    assert set(exact) == set(approx)
    for app, n in exact.items():
        assert abs(approx[app] - n) <= 0.05 * n
    rows = _clean_table(objs)
    lags = defaultdict(list)
    for r in rows:
        if r["ts_event"] is not None and r["ts_server_uploaded"] is not None:
            lags[r["id_app"]].append((r["ts_server_uploaded"] - r["ts_event"]).total_seconds())
    for r in tracking.ingest_lag_percentiles(spark, folder).collect():
        values = sorted(lags[r.id_app])
        assert r.rows == len(values)
        for p, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = max(1, int((p - 0.01) * len(values)))
            hi = min(len(values), -int(-(p + 0.01) * len(values) // 1))
            assert values[lo - 1] - 1e-6 <= got <= values[hi - 1] + 1e-6


def test_session_funnel(spark, case):
    folder, _, objs = case
    rows = _clean_table(objs)
    sessions = defaultdict(list)
    for r in rows:
        if r["id_device"] is not None and r["id_session"] is not None and r["id_session"] != "-1":
            sessions[(r["id_app"], r["id_device"], r["id_session"])].append(r)
    steps = ["home_page_viewed", "listing_page_viewed", "visit_scheduled"]
    out = defaultdict(lambda: [0, 0, 0, 0])
    for (app, _, _), rs in sessions.items():
        times = [r["ts_event"] for r in rs if r["ts_event"] is not None]
        day = min(times).date() if times else None
        firsts = [min((r["ts_event"] for r in rs if r["event_type"] == s and r["ts_event"] is not None), default=None)
                  for s in steps]
        g = out[(app, day)]
        g[0] += 1
        ok = firsts[0] is not None
        g[1] += ok
        ok = ok and firsts[1] is not None and firsts[1] >= firsts[0]
        g[2] += ok
        ok = ok and firsts[2] is not None and firsts[2] >= firsts[1]
        g[3] += ok
    assert_same_rows(tracking.session_funnel(spark, folder).collect(),
                     [(a, d, *v) for (a, d), v in out.items()])


def _files(folder):
    return pq.read_table(f"{folder}/landing_files.parquet").to_pylist()


def _naive(ts):
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def test_duplicate_events_report(spark, case):
    folder, table, _ = case
    files = {f["file_path"]: _naive(f["modified_at"]) for f in _files(folder)}
    lines = sorted((r for r in table if r["line"].strip()), key=lambda r: (files[r["file_path"]], r["file_path"], r["line_no"]))
    first = {}
    for r in lines:
        o = _obj(r["line"])
        if o is not None and o.get("uuid") is not None:
            first.setdefault(o["uuid"], (r["file_path"], r["line_no"]))
    out = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for r in lines:
        o = _obj(r["line"])
        g = out[r["file_path"]]
        g[0] += 1
        if o is None:
            g[1] += 1
        elif o.get("uuid") is None:
            g[2] += 1
        elif first[o["uuid"]][0] != r["file_path"]:
            g[3] += 1
        elif first[o["uuid"]][1] != r["line_no"]:
            g[4] += 1
        else:
            g[5] += 1
    expected = [(f, files[f], *v) for f, v in out.items()]
    assert_same_rows(tracking.duplicate_events_report(spark, folder).collect(), expected)


def test_schema_drift_report(spark, case):
    folder, table, _ = case
    files = {f["file_path"]: _naive(f["modified_at"]) for f in _files(folder)}
    firsts, file_sets, counts, total = {}, defaultdict(set), Counter(), 0
    for r in table:
        o = _obj(r["line"])
        if o is None:
            continue
        total += 1
        for k in set(o):
            counts[k] += 1
            file_sets[k].add(r["file_path"])
            key = (files[r["file_path"]], r["file_path"])
            if k not in firsts or key < firsts[k]:
                firsts[k] = key
    expected = [(k, firsts[k][1], firsts[k][0], len(file_sets[k]), n, n / total) for k, n in counts.items()]
    assert_same_rows(tracking.schema_drift_report(spark, folder).collect(), expected)


def test_hourly_file_arrivals(spark, case):
    folder, table, _ = case
    name = re.compile(r"^(.*/)?([^/_]+)_(\d{4}-\d{2}-\d{2})_(\d{2})#[^/]*$")
    lines = Counter(r["file_path"] for r in table if r["line"].strip())
    per_hour = defaultdict(lambda: [0, 0, None])
    for f in _files(folder):
        m = name.match(f["file_path"])
        if not m:
            continue
        hour = dt.datetime.strptime(f"{m.group(3)} {m.group(4)}", "%Y-%m-%d %H")
        g = per_hour[(m.group(2), hour)]
        g[0] += 1
        g[1] += lines[f["file_path"]]
        arrived = _naive(f["modified_at"])
        g[2] = arrived if g[2] is None or arrived > g[2] else g[2]
    expected = []
    for app in {a for a, _ in per_hour}:
        hours = sorted(h for a, h in per_hour if a == app)
        h = hours[0]
        while h <= hours[-1]:
            files_n, lines_n, last = per_hour.get((app, h), [0, 0, None])
            delay = None if last is None else (last - (h + dt.timedelta(hours=1))).total_seconds() / 60
            expected.append((app, h, files_n, lines_n, last, delay))
            h += dt.timedelta(hours=1)
    assert_same_rows(tracking.hourly_file_arrivals(spark, folder).collect(), expected)


def test_campaign_conversion(spark, case):
    folder, _, objs = case
    rows = _clean_table(objs)
    first, goal = {}, {}
    for r in rows:
        if r["id_user"] is None or r["ts_event"] is None:
            continue
        key = (r["ts_event"], r["uuid"])
        if r["id_user"] not in first or key < first[r["id_user"]][0]:
            first[r["id_user"]] = (key, r)
        if r["event_type"] == "visit_scheduled":
            goal[r["id_user"]] = min(goal.get(r["id_user"], r["ts_event"]), r["ts_event"])
    out = defaultdict(lambda: [0, 0])
    for user, ((ts, _), r) in first.items():
        g = out[(r["up_utm_source"], r["up_utm_medium"])]
        g[0] += 1
        g[1] += user in goal and goal[user] <= ts + dt.timedelta(days=7)
    assert_same_rows(tracking.campaign_conversion(spark, folder).collect(),
                     [(s, m, u, c, c / u) for (s, m), (u, c) in out.items()])


def test_approx_daily_devices_within_bound(spark, case):
    folder, _, objs = case
    exact = defaultdict(set)
    for r in _clean_table(objs):
        day = _day(r["ts_event"])
        exact.setdefault(day, set())
        if r["id_device"] is not None:
            exact[day].add(r["id_device"])
    got = {r.event_date: r.approx_devices for r in tracking.approx_daily_distinct_devices(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, devices in exact.items():
        assert abs(got[day] - len(devices)) <= 0.05 * len(devices)


@pytest.mark.parametrize("name", FOLDERS)
def test_device_retention_weekly(spark, data_root, name):
    folder = f"{data_root}/{name}"
    cols = ["id_app", "id_device", "ts_event"]
    seen = defaultdict(set)
    for r in clean_table(load_lines(spark, folder, "tracking_lines"), cols).select(
            "id_app", "id_device", (F.unix_micros("ts_event")).alias("t")).collect():
        if None not in tuple(r):
            day = dt.date(1970, 1, 1) + dt.timedelta(days=r.t // 86_400_000_000)
            seen[r.id_app, r.id_device].add(day - dt.timedelta(days=day.weekday()))
    cohorts, active = Counter(), Counter()
    for (app, _), weeks in seen.items():
        cohorts[app, min(weeks)] += 1
        active.update((app, min(weeks), (w - min(weeks)).days // 7) for w in weeks)
    assert_same_rows(tracking.device_retention_weekly(spark, folder).collect(),
                     [(a, c, n, cohorts[a, c], k, k / cohorts[a, c]) for (a, c, n), k in active.items()])
