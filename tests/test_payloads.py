"""Periods of equal JSON types per payload field. All payloads are made up for the tests."""

import datetime as dt

from skyledger.plans.payloads import payload_shape, payload_type_history
from tests.fixtures import ts

SCHEMA = "response_id long, location string, status int, body string, fetched_at timestamp, run_id long"


def history(spark, rows):
    raw = spark.createDataFrame([(i, "x", status, body, ts(t) if t else None, 0) for i, t, status, body in rows], SCHEMA)
    return {(r.path, r.first_week): (r.last_week, r.json_types, r.payloads) for r in payload_type_history(raw).collect()}


def test_shape_names_nested_values_and_elements():
    body = '{"a": [1, "x", [true]], "b": {"c": null, "d e": []}, "a.b": 1e400, "n": %s}' % ("9" * 5000)
    assert payload_shape(body) == (
        "array a", "array a[]", "array b.d e", "boolean a[][]", "null b.c", "number a.b", "number a[]", "number n",
        "object b", "string a[]")
    assert payload_shape('{"\\ud800": 1}') == ("number ?",)


def test_periods_end_with_a_change_of_types_only(spark):
    monday = dt.date(2026, 1, 5)
    week = [monday + dt.timedelta(7 * k) for k in range(5)]
    got = history(spark, [
        (1, "2026-01-05 00:00:00", 200, '{"v": 1}'),
        (1, "2026-01-05 00:00:00", 200, '{"v": 1}'),
        (2, "2026-01-11 23:59:59", 200, '{"v": null}'),
        (3, "2026-01-12 00:00:00", 200, '{"w": [1, "1"]}'),
        (4, "2026-01-20 00:00:00", 200, '{"v": null, "w": []}'),
        (5, "2026-01-21 00:00:00", 200, '{"v": 2.5}'),
        (6, "2026-01-27 00:00:00", 200, '{"v": "2.5"}'),
        (7, "2026-02-02 00:00:00", 200, '{"v": 3}'),
        (8, "2026-02-02 00:00:00", 500, '{"v": true}'),
        (9, "2026-02-02 00:00:00", 200, '{"v": true'),
        (10, None, 200, '{"v": true}'),
    ])
    assert got == {
        ("v", week[0]): (week[2], "null,number", 4),
        ("v", week[3]): (week[3], "string", 1),
        ("v", week[4]): (week[4], "number", 1),
        ("w", week[1]): (week[2], "array", 2),
        ("w[]", week[1]): (week[1], "number,string", 1),
    }


def test_no_responses(spark):
    assert history(spark, []) == {}
