"""Payload files and the fetch of current weather. All payloads are made up for the tests."""

import json
from collections import Counter

from skyledger.plans import gold
from skyledger.plans.bronze import refreshed_places
from skyledger.session import scratch_dir
from skyledger.sources.fetch import fetch_to_bronze
from skyledger.sources.warehouse import Warehouse
from tests.fixtures import SERIES, history_df


def test_only_open_places_are_asked_again(spark, tmp_path):
    """Place b answers at the third request, c never; a restarted run asks for c alone."""
    places = spark.createDataFrame([(1, "a", True), (2, "b", True), (3, "c", True), (4, "d", False)],
                                   "location_id long, query string, active boolean")
    asked = str(tmp_path)

    def transport(query):
        import os
        import uuid
        open(f"{asked}/{query}-{uuid.uuid4().hex}", "w").close()
        times = sum(name.startswith(query) for name in os.listdir(asked))
        return (200, json.dumps({"name": query})) if query == "a" or (query == "b" and times >= 3) else (503, "busy")

    def requests():
        return Counter(p.name[0] for p in tmp_path.iterdir())

    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    first = fetch_to_bronze(places, transport, warehouse, 7, partitions=2, wait_s=0).collect()
    assert requests() == {"a": 1, "b": 3, "c": 3}
    assert len(first) == 7 and len({r.response_id for r in first}) == 7
    again = fetch_to_bronze(places, transport, warehouse, 7, partitions=2, retries=0, wait_s=0)
    assert requests() == {"a": 1, "b": 3, "c": 4} and again.count() == 8
    fetch_to_bronze(places, transport, warehouse, 8, partitions=2, retries=0, wait_s=0)
    assert requests() == {"a": 2, "b": 4, "c": 5}


def test_pressure_trend_where_ids_repeat(spark):
    """Of rows equal in time and id, the one with the lower pressure comes first."""
    base = (1, "2026-03-19 10:00:00", 20.0, 19.5, 1010, "Clear", "x")
    tie = [(2, "2026-03-19 12:00:00", 20.0, 19.5, p, "Clear", d) for p, d in ((1020, "b"), (None, "a"), (1011, None), (1011, "c"))]
    last = (3, "2026-03-19 14:00:00", 20.0, 19.5, 1015, "Clear", "y")
    for rows in ([base, *tie, last], [last, *tie[::-1], base]):
        got = {r.coletado_em.hour: (r.pressure, r.variacao, r.weather_description) for r in gold.pressure_trend(history_df(spark, rows)).collect()}
        assert got == {10: (1010, None, "x"), 12: (1011, 1, "c"), 14: (1015, None, "y")}
    assert gold.pressure_trend(history_df(spark, SERIES)).count() == len(SERIES)


def test_places_follow_their_newest_response(spark):
    """A missing country is filled, a moved place moves, and a second refresh changes nothing."""
    stored = [(1, 10, None, 1.0, 2.0, 0), (2, 10, "BR", 1.5, 2.0, 0), (3, 11, "PT", 5.0, 6.0, 60), (4, 12, "PT", 0.0, 0.0, 0)]
    places = spark.createDataFrame(stored, "location_id long, city_id int, country string, latitude double, longitude double, utc_offset_s int")
    bodies = ['{"id": 10, "dt": 50, "sys": {"country": "BR"}, "coord": {"lat": "1.5", "lon": 2.0}, "timezone": "0"}',
              '{"id": 10, "dt": 40, "sys": {"country": "XX"}}', '{"id": "11", "dt": 7, "coord": {"lat": null}}', "{}"]
    raw = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "response_id long, status int, body string")
    once = refreshed_places(places, raw)
    got = {r.location_id: (r.country, r.latitude, r.longitude, r.utc_offset_s, r.changed, r.last_observed is None) for r in once.collect()}
    assert got == {1: ("BR", 1.5, 2.0, 0, True, False), 2: ("BR", 1.5, 2.0, 0, False, False),
                   3: ("PT", 5.0, 6.0, 60, False, False), 4: ("PT", 0.0, 0.0, 0, False, True)}
    assert refreshed_places(once.select(places.columns), raw).where("changed").count() == 0
