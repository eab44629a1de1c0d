"""Rainfall, history repair, load reconciliation and nearest places on small made-up rows."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.plans import bronze, quality
from skyledger.session import scratch_dir
from skyledger.sources.warehouse import Warehouse
from tests.test_loads import responses


def test_rain_counts_once_an_hour(spark):
    hour = 1_773_968_400 // 86_400 * 86_400
    bodies = [(hour, '"rain": {"1h": 1.5}'), (hour + 60, '"rain": {"1h": "2.25"}'), (hour + 3600, '"rain": null'),
              (hour + 7200, '"rain": {"1h": 0.5}'), (hour + 86_400, '"x": 1')]
    raw = spark.createDataFrame(
        [(i, "a", 200, '{"id": 7, "dt": %d, %s}' % b, dt.datetime(2026, 1, 1), 1) for i, b in enumerate([*bodies, bodies[0]])],
        schemas.RAW_RESPONSES)
    rows = sorted(tuple(r)[2:] for r in quality.rainfall_daily(raw).collect())
    assert rows == [(1, 0, 0.0), (3, 2, 2.75)]


def test_repair_merges_copies_and_is_a_fixed_point(spark):
    base = {c: None for c in schemas.HISTORY_COLUMNS}
    rows = [base | {"id": 3, "weather_description": " Céu  LIMPO ", "nuvens_cobertura": 10},
            base | {"id": 2, "weather_description": "ce\u0301u limpo", "nuvens_cobertura": 10, "condicao_nuvens": "nublado"},
            base | {"id": 5, "nuvens_cobertura": 101, "condicao_nuvens": "nublado"}]
    history = spark.createDataFrame([tuple(r.values()) for r in rows], schemas.HISTORY)
    once = quality.repaired_history(history)
    found = sorted((r.id, r.weather_description, r.condicao_nuvens) for r in once.collect())
    assert found == [(2, "céu limpo", "céu limpo"), (5, None, None)]
    assert sorted(map(str, quality.repaired_history(once).collect())) == sorted(map(str, once.collect()))


def test_reconciliation_finds_missing_and_repeated_responses(spark):
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    raw = responses(spark, [1, 2, 3])
    bronze.load_batch(raw.where("response_id < 3"), spark.createDataFrame([], schemas.HISTORY), warehouse)
    assert tuple(quality.load_reconciliation(raw, warehouse).first()) == (1, 3, 3, 2, 1, 0)
    twice = bronze.stored_history(warehouse).where("response_id = 1").select("response_id", *schemas.HISTORY_COLUMNS)
    bronze.store_history(warehouse, twice, "again")
    assert tuple(quality.load_reconciliation(raw, warehouse).first()) == (1, 3, 3, 2, 1, 1)


def test_nearest_places_equal_a_full_search(spark):
    rng = random.Random(1)
    places = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(60)]
    places += [(100 + i, 10 + i / 1000, 179.999) for i in range(5)] + [(200, 10.0, -179.999), (201, 10.0, -179.999), (300, None, 1.0)]

    def km(a, b):
        (p, q), (r, s) = (map(math.radians, x[1:]) for x in (a, b))
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * quality.EARTH_RADIUS_KM * math.asin(min(1, math.sqrt(h)))

    found = quality.nearest_places(spark.createDataFrame(places, "city_id int, latitude double, longitude double")).collect()
    known = [p for p in places if p[1] is not None]
    assert {r.city_id: r.neighbour_id for r in found} == {
        a[0]: min((km(a, b), b[0]) for b in known if b[0] != a[0])[1] for a in known}
    alone = spark.createDataFrame(places[:1], "city_id int, latitude double, longitude double")
    assert quality.nearest_places(alone).where(F.lit(True)).collect() == []
