"""Station analytics against plain searches over small made-up series."""

import datetime as dt
import itertools
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators.asof import nearest_before
from skyledger.plans import stations
from skyledger.session import scratch_dir
from skyledger.sources.warehouse import Warehouse

UTC = dt.timezone.utc
START = dt.datetime(2026, 1, 1, tzinfo=UTC)


def history_of(spark, rows, columns):
    """A history with the given columns, all others null."""
    known = spark.createDataFrame(rows, ", ".join(f"{c} {schemas.HISTORY[c].dataType.simpleString()}" for c in columns))
    return known.select(*[F.col(c) if c in columns else F.lit(None).cast(schemas.HISTORY[c].dataType).alias(c)
                          for c in schemas.HISTORY_COLUMNS])


def test_nearest_before_equals_plain_search(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([1, 1, 2, None]), START + dt.timedelta(minutes=30 * rng.randrange(200)), i) for i in range(300)]
    rows += [(400, 1, None, 0), (401, 1, rows[0][2], 7), (402, 1, rows[0][2], 8)]
    df = spark.createDataFrame(rows, "id long, k int, t timestamp, v int")
    got = {r.id: r.e and (r.e.id, r.e.v) for r in nearest_before(df, ["k"], "t", "id", ["v"], 3 * 3600, 3600, "e").collect()}
    for i, k, t, _ in rows:
        near = [(abs(t - u - dt.timedelta(hours=3)), u, j, v) for j, q, u, v in rows
                if k is not None and q == k and t and u and abs(t - u - dt.timedelta(hours=3)) <= dt.timedelta(hours=1)]
        assert got[i] == (min(near)[2:] if near else None)
    assert len(got) == len(rows)


def test_level_periods_are_the_cheapest():
    rng = np.random.default_rng(0)
    for n in (1, 2, 5, 9):
        for _ in range(20):
            values = rng.choice([0.0, 5.0, 9.0], n) + rng.normal(size=n)

            def price(cuts):
                parts = [values[a:b] for a, b in zip(cuts, [*cuts[1:], n])]
                return sum(((p - p.mean()) ** 2).sum() + 12 for p in parts)

            every = [(0, *c) for k in range(n) for c in itertools.combinations(range(1, n), k)]
            assert np.isclose(price(stations.level_periods(values, 12.0)), min(map(price, every)))


def test_planted_shift_is_found_and_no_other(spark):
    rng = random.Random(1)
    rows = [(c * 1000 + d, c, START + dt.timedelta(days=d, hours=h), round(1013 + rng.gauss(0, 3)) + 10 * (c == 1 and d >= 60))
            for c in (1, 2) for d in range(120) for h in (3, 15)]
    found = stations.station_shifts(history_of(spark, rows, ["id", "city_id", "coletado_em", "pressure"])).collect()
    assert [r.city_id for r in found].count(2) == 1
    first, second = sorted((r for r in found if r.city_id == 1), key=lambda r: r.starts)
    assert abs((second.starts - START.date()).days - 60) <= 2 and first.change is None and 8 < second.change < 12
    assert first.days + second.days == 120


def test_estimates_with_half_of_all_stations_in_one_city(spark):
    rng = random.Random(4)
    places = [(k, k * 10, *((10 + rng.random() / 100, 20.0) if k % 2 else (rng.uniform(-80, 80), rng.uniform(-180, 180)))) for k in range(40)]
    places += [(50, 390, 0.0, 0.0), (51, 777, 10.0, 20.0), (52, 778, 10.0, 20.0)]
    locations = spark.createDataFrame(places, "location_id long, city_id int, latitude double, longitude double")
    rows = [(k, p[1], START + dt.timedelta(days=d), float(rng.randrange(30))) for d in range(4) for k, p in enumerate(places[:40]) if rng.random() < 0.8 - d / 4]
    rows += [(99, 5555, START, 100.0), (98, None, START, 100.0)]
    got = stations.temperature_estimates(history_of(spark, rows, ["id", "city_id", "coletado_em", "temperatura"]), locations).collect()
    where = {c: (lat, lon) for _, c, lat, lon in reversed(places)}
    days = {t.date() for _, c, t, _ in rows if c in where}
    assert len(got) == len(where) * len(days)

    def far(a, b):
        (p, q), (r, s) = np.radians(where[a]), np.radians(where[b])
        return np.sin((p - r) / 2) ** 2 + np.cos(p) * np.cos(r) * np.sin((q - s) / 2) ** 2

    for r in got:
        today = {c: v for _, c, t, v in rows if t.date() == r.data and c in where}
        near = sorted((far(r.city_id, c), c) for c in today if c != r.city_id)[:5]
        assert r.measured == today.get(r.city_id) and r.stations == len(near)
        assert (r.estimate is None) if not near else np.isclose(r.estimate, np.mean([today[c] for _, c in near]))


def test_profile_of_stored_days(spark):
    rng = random.Random(6)
    rows = [(i, "a" if i % 3 else "b", START + dt.timedelta(hours=rng.randrange(24 * 80)), rng.gauss(20, 8),
             rng.choice(["x", "X", "y", None, f"d{i % 50}"])) for i in range(6000)]
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    columns = ["id", "city_nome", "coletado_em", "temperatura", "weather_description"]
    stations.store_day_profiles(history_of(spark, rows, columns), warehouse)
    frame = pd.DataFrame(rows, columns=["id", "city", "t", "v", "d"])
    frame["day"] = frame.t.map(lambda t: t.date())
    got = stations.profile_of_days(warehouse).collect()
    assert {(r.city_nome, r.data) for r in got} == set(zip(frame.city, frame.day)) and len(got) == len({(r.city_nome, r.data) for r in got})
    for r in got:
        covered = frame[(frame.city == r.city_nome) & (frame.day <= r.data) & (frame.day > r.data - dt.timedelta(days=30))]
        ordered = np.sort(covered.v)
        assert r.n == len(covered) and r.p10 <= r.p50 <= r.p90
        for q, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            rank = np.searchsorted(ordered, value) + 1
            assert value in ordered and abs(rank - np.ceil(q * r.n)) <= max(1, 0.02 * r.n)
        assert abs(r.descriptions - covered.d.nunique()) <= max(1, 0.05 * covered.d.nunique())


def test_sequences_equal_plain_search(spark):
    rng = random.Random(8)
    rows = [(i, f"c{i % 7}", START + dt.timedelta(hours=rng.randrange(24 * 6)), rng.choice(["Rain", "Clear", "Snow", "Fog", None])) for i in range(160)]
    got = {r.pattern: r.city_days for r in stations.condition_sequences(
        history_of(spark, rows, ["id", "city_nome", "coletado_em", "weather_main"]), 0.0).collect()}
    days, want = {}, {}
    for i, c, t, m in sorted(rows, key=lambda r: (r[2], r[0])):
        if m:
            days.setdefault((c, t.date()), []).append(m)
    for seq in (s for s in days.values() if len(set(s)) > 1):
        found = {c for k in (2, 3) for c in itertools.combinations(seq, k) if all(a != b for a, b in zip(c, c[1:]))}
        for c in found:
            want[" > ".join(c)] = want.get(" > ".join(c), 0) + 1
    assert got == want


def test_sequences_sort_no_lists(spark):
    """Rows are sorted by the thousand per day, so the day's list must not go with each."""
    found = stations.condition_sequences(history_of(spark, [(1, "a", START, "Rain")], ["id", "city_nome", "coletado_em", "weather_main"]))
    assert "first(seen" not in found._jdf.queryExecution().optimizedPlan().toString()
