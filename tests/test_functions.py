"""Column functions: JSON-line validity, campaign parameters, paying flag, timestamps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tideline.functions.clean import house_id, parse_timestamp, paying_flag, utc_date, utm_value
from tideline.functions.json_lines import is_json_object, parse_lines


def _one(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@pytest.mark.parametrize("line,ok", [
    ('{"a": 1}', True), (' {"a": 1} ', True), ("{}", True),
    ('{"a": 1} trailing', False), ('{"a":1}}', False), ('{"a":1}]', False), ('{"a":1}{"a":2}', False),
    ('[{"a": 1}]', False), ("5", False), ('"x"', False), ("null", False), ('{"a": 1', False),
    ("{'a': 1}", False), ('{"a": NaN}', False), ("", False),
])
def test_json_object_validity(spark, line, ok):
    assert _one(spark, [line], is_json_object) == [ok]


def test_fields_are_text(spark):
    lines = spark.createDataFrame(
        [("f", 1, '{"n": 890000017, "s": "x", "o": {"k": [1, 2]}, "b": true, "z": null, "$i": "d"}'),
         ("f", 2, "   "), ("f", 3, '{"n": ')], "file_path string, line_no long, line string")
    rows = parse_lines(lines, ["n", "s", "o", "b", "z", "$i", "missing"]).orderBy("line_no").collect()
    assert len(rows) == 2  # the blank line is dropped
    first = rows[0].asDict()
    assert (first["n"], first["s"], first["o"], first["b"], first["z"], first["i"], first["missing"]) == \
        ("890000017", "x", '{"k":[1,2]}', "true", None, "d", None)
    assert rows[1]["_is_object"] is False and rows[1]["n"] is None


@pytest.mark.parametrize("uri,expected", [
    ("/?utm_source=a$b", "a"),
    ("/?xutm_source=z&utm_source=a", "z"),
    ("/?utm_source=&utm_source=b", "b"),
    ("/?utm_source=a%20b+c", "a%20b+c"),
    ("/?UTM_SOURCE=a", "direct"),
    ("/?utm_source=ads|x", "ads"),
    ("/?utm_source=blog#top", "blog#top"),
    ("/?utm_source=", "direct"),
    (None, "direct"),
])
def test_utm_source(spark, uri, expected):
    assert _one(spark, [uri], lambda c: utm_value(c, "source")) == [expected]


def test_house_id(spark):
    values = ['{"house_id": 890000017}', '{"house_id": "890000017"}', '{"listing": {"house_id": 1}}',
              '{"house_id": null}', "not json", None, '{"house_id": {"a": 1}}']
    assert _one(spark, values, house_id) == ["890000017", "890000017", None, None, None, None, '{"a":1}']


def test_paying_flag(spark):
    values = ["T", "yes", "1", " true ", "no", "0", "False", "f", "maybe", "", "sim", None]
    assert _one(spark, values, paying_flag) == [True, True, True, True, False, False, False, False,
                                                None, None, None, None]


def test_parse_timestamp(spark):
    values = ["2022-03-01T10:00:00-03:00", "2024-05-02 08:08:24.644557", "2024-05-02 08:08:24",
              " 2024-05-02 08:08:24Z ", "soon", "n/a", "", "0000-00-00 00:00:00", "2024-05-02",
              "2024-02-30 00:00:00", "2024-05-02 08:08:24.1234567", None]
    got = _one(spark, values, parse_timestamp)
    as_utc = [None if g is None else g.replace(tzinfo=None) for g in got]
    assert as_utc[:4] == [dt.datetime(2022, 3, 1, 13, 0), dt.datetime(2024, 5, 2, 8, 8, 24, 644557),
                          dt.datetime(2024, 5, 2, 8, 8, 24), dt.datetime(2024, 5, 2, 8, 8, 24)]
    assert as_utc[4:] == [None] * 8


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-05-01 23:30:00Z",)], "v string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert df.select(utc_date(parse_timestamp(F.col("v")))).first()[0] == dt.date(2024, 5, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
