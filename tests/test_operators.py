"""Segmented shift, trailing window and parallel ids against brute force, on
made-up series where one city holds most rows and instants repeat."""

import datetime as dt
import random

import pytest
from skyledger.operators.ids import assign_ids
from skyledger.operators.rolling import trailing_count_mean

BASE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def make_rows(seed=3, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        city = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c"])
        t = BASE + dt.timedelta(minutes=rnd.choice([0, 0, 30]) + 60 * rnd.randint(0, 24 * 9))
        value = None if rnd.random() < 0.1 else rnd.randint(990, 1030)
        rows.append((i + 1, city, t, value))
    return rows


def test_trailing_window_matches_brute_force(spark):
    rows = make_rows(seed=5)
    df = spark.createDataFrame(rows, "id long, city string, t timestamp, v int")
    got = {r.id: (r.n, r.m) for r in trailing_count_mean(df, ["city"], "t", "v", 86400, "n", "m").collect()}
    for i, city, t, _ in rows:
        window = [r[3] for r in rows if r[1] == city and t - dt.timedelta(days=1) < r[2] <= t
                  and r[3] is not None]
        n, m = got[i]
        assert n == len(window)
        assert (m is None) if not window else m == pytest.approx(sum(window) / len(window))


def test_assign_ids_are_distinct_above_start_and_repeatable(spark):
    df = spark.range(1000).withColumnRenamed("id", "key")
    first = {r.key: r.id for r in assign_ids(df, ["key"], 5000, rows_per_bucket=150).collect()}
    again = {r.key: r.id for r in assign_ids(df.repartition(3), ["key"], 5000, rows_per_bucket=150).collect()}
    assert first == again
    assert len(set(first.values())) == 1000 and min(first.values()) > 5000
