"""Checks and repairs of stored observations, and rainfall from the raw payloads."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.json import epoch_field, field
from skyledger.functions.labels import cloud_label
from skyledger.functions.numeric import rounded
from skyledger.functions.text import normal_form_udf
from skyledger.functions.time import day_of, hour_of, hour_start
from skyledger.plans import bronze, gold
from skyledger.session import checkpointed, scratch_dir
from skyledger.sources import tables
from skyledger.sources.warehouse import Warehouse

EARTH_RADIUS_KM = 6371.0


def rainfall_daily(raw: DataFrame) -> DataFrame:
    """Rain per provider city id and UTC day. Stations report the last hour's rain
    again and again, so an hour counts with its largest report."""
    v = F.col("_v")
    reports = bronze.accepted(
        raw, field(v, "$.id", "int").alias("city_id"), epoch_field(v, "$.dt").alias("at"),
        F.coalesce(field(v, "$.rain['1h']", "double"), F.lit(0.0)).alias("mm")).dropna(subset=["city_id", "at"])
    hours = (reports.groupBy("city_id", day_of("at").alias("data"), hour_of("at").alias("hora"))
             .agg(F.max("mm").alias("mm")))
    return rounded(hours.groupBy("city_id", "data").agg(
        F.count(F.lit(1)).cast("int").alias("hours_reported"),
        F.count_if(F.col("mm") > 0).cast("int").alias("rainy_hours"),
        F.sum("mm").alias("rain_mm")), "rain_mm")


def summary_audit(history: DataFrame, stored: DataFrame) -> DataFrame:
    """City-days whose stored temperature summary is missing, stale, or has no
    observation behind it, with the stored values and the right ones."""
    fresh = gold.daily_temperature(history).select(
        "city_nome", "data", F.col("temp_media").alias("media"), F.col("temp_max").alias("maxima"),
        F.col("temp_min").alias("minima"), F.lit(True).alias("_fresh"))
    both = stored.select("city_nome", "data", "temp_media", "temp_max", "temp_min", F.lit(True).alias("_stored")).join(
        fresh, ["city_nome", "data"], "full")
    same = (F.col("temp_media").eqNullSafe(F.col("media")) & F.col("temp_max").eqNullSafe(F.col("maxima"))
            & F.col("temp_min").eqNullSafe(F.col("minima")))
    finding = (F.when(F.col("_stored").isNull(), "missing").when(F.col("_fresh").isNull(), "unfounded")
               .when(~same, "stale"))
    return both.withColumn("finding", finding).where("finding is not null").select(
        "city_nome", "data", "finding", "temp_media", "temp_max", "temp_min", "media", "maxima", "minima")


def repaired_history(history: DataFrame) -> DataFrame:
    """Observations with cloud labels set anew and one spelling per description; of
    rows that then differ in nothing but their id, the lowest id stays. Repairing a
    repaired history changes nothing."""
    values = [c for c in schemas.HISTORY_COLUMNS if c != "id"]
    return (history.withColumn("condicao_nuvens", cloud_label("nuvens_cobertura"))
            .withColumn("weather_description", normal_form_udf("weather_description"))
            .groupBy(*values).agg(F.min("id").alias("id")).select(*schemas.HISTORY_COLUMNS))


def load_reconciliation(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Per hourly run, how many accepted responses the stored history holds once, not
    at all, or more than once."""
    responses = (bronze.classified(raw).select("run_id", "response_id", F.col("reason").isNull().alias("ok"))
                 .groupBy("run_id", "response_id").agg(F.max("ok").alias("ok")))
    stored = (bronze.stored_history(warehouse).where("response_id is not null")
              .groupBy("response_id").agg(F.count(F.lit(1)).alias("n")))
    ok, n = F.col("ok"), F.coalesce("n", F.lit(0))
    return responses.join(stored, "response_id", "left").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(ok).alias("accepted"), F.count_if(ok & (n > 0)).alias("loaded"),
        F.count_if(ok & (n == 0)).alias("missing"), F.count_if(ok & (n > 1)).alias("repeated"))


def _distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two points in degrees (haversine formula)."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(c) for c in (lat_a, lon_a, lat_b, lon_b))
    h = (F.pow(F.sin((lat_b - lat_a) / 2), 2)
         + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_places(places: DataFrame) -> DataFrame:
    """Each place's nearest other one: ``city_id``, ``neighbour_id``, ``distance_km``.

    Places lie in the cells of a cube around the globe, and each looks into its own
    and the adjoining cells. What it finds within a cell's width is the nearest; the
    places left look again in cells four times as wide.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = checkpointed(places.dropna(subset=["city_id", "latitude", "longitude"]).select(
        "city_id", "latitude", "longitude",
        F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)).alias("at")))
    width = min(2.0, math.sqrt(4 * math.pi / max(1, points.count())))
    pending, found = points, []
    steps = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    while True:
        cell = [F.floor(F.col("at")[k] / width) for k in range(3)]
        looking = pending
        for k in range(3):
            looking = looking.withColumn(f"step{k}", F.explode(steps))
        looking = looking.select(
            "city_id", "latitude", "longitude", *[(cell[k] + F.col(f"step{k}")).alias(f"c{k}") for k in range(3)])
        others = points.select(F.col("city_id").alias("neighbour_id"), F.col("latitude").alias("lat_b"),
                               F.col("longitude").alias("lon_b"), *[cell[k].alias(f"c{k}") for k in range(3)])
        near = looking.join(others, ["c0", "c1", "c2"]).where("city_id <> neighbour_id").withColumn(
            "distance_km", _distance_km(*map(F.col, ("latitude", "longitude", "lat_b", "lon_b"))))
        best = near.groupBy("city_id").agg(F.min(F.struct("distance_km", "neighbour_id")).alias("b")).select(
            "city_id", "b.neighbour_id", "b.distance_km")
        if width < 2:
            best = best.where(2 * F.sin(F.col("distance_km") / (2 * EARTH_RADIUS_KM)) < width)
        found.append(checkpointed(best))
        pending = checkpointed(pending.join(found[-1], "city_id", "left_anti"))
        if width >= 2 or not pending.limit(1).count():
            break
        width = min(2.0, width * 4)
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def neighbour_check(locations: DataFrame, history: DataFrame) -> DataFrame:
    """Each place's mean temperature difference from its nearest neighbour over the
    hours in which both have readings; a place that reads wrong stands out."""
    places = (locations.where("city_id is not null").groupBy("city_id")
              .agg(F.min_by(F.struct("latitude", "longitude"), "location_id").alias("p")).select("city_id", "p.*"))
    pairs = nearest_places(places)
    hourly = checkpointed(history.select("city_id", "coletado_em", "temperatura").dropna()
                          .groupBy("city_id", hour_start("coletado_em").alias("hour")).agg(F.avg("temperatura").alias("t")))
    other = hourly.select(F.col("city_id").alias("neighbour_id"), "hour", F.col("t").alias("t_b"))
    compared = (hourly.join(pairs, "city_id").join(other, ["neighbour_id", "hour"])
                .groupBy("city_id").agg(F.count(F.lit(1)).alias("hours"), F.avg(F.col("t") - F.col("t_b")).alias("mean_diff")))
    return (places.select("city_id").join(pairs, "city_id", "left").join(compared, "city_id", "left")
            .select("city_id", "neighbour_id", "distance_km", F.coalesce("hours", F.lit(0)).alias("hours"), "mean_diff"))


# Jobs over a data folder, each with a fresh warehouse under the checkpoint root.

def run_rainfall_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return rainfall_daily(tables.raw_responses(spark, data_dir))


def run_summary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_audit(tables.history(spark, data_dir), tables.daily_store(spark, data_dir))


def run_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the repaired history as a table of its own; the given one stays as it is."""
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    warehouse.replace(repaired_history(tables.history(spark, data_dir)), "repaired_history")
    return warehouse.read("repaired_history", schemas.HISTORY)


def run_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the even runs, the odd runs and the even ones again, then compare."""
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    raw, history = tables.raw_responses(spark, data_dir), tables.history(spark, data_dir)
    bronze.store_history(warehouse, history, "stored")
    for odd in (0, 1, 0):
        bronze.load_batch(raw.where(F.pmod("run_id", F.lit(2)) == odd), history, warehouse)
    return load_reconciliation(raw, warehouse)


def run_neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbour_check(tables.locations(spark, data_dir), tables.history(spark, data_dir))


# Expected-result SQL (DuckDB dialect).

SUMMARY_AUDIT_SQL = """
WITH f AS (
  SELECT city_nome, cast(coletado_em AT TIME ZONE 'UTC' AS date) AS data, avg(temperatura) AS m,
         max(temperatura) AS maxima, min(temperatura) AS minima
  FROM weather_history WHERE city_nome IS NOT NULL AND coletado_em IS NOT NULL GROUP BY ALL),
r AS (SELECT * EXCLUDE (m), round(cast(printf('%.14e', m) AS decimal(38, 18)), 2)::double AS media FROM f)
SELECT city_nome, data,
       CASE WHEN s.id IS NULL THEN 'missing' WHEN r.found IS NULL THEN 'unfounded' ELSE 'stale' END AS finding,
       temp_media, temp_max, temp_min, media, maxima, minima
FROM daily_temperature_store s FULL JOIN (SELECT *, 1 AS found FROM r) r USING (city_nome, data)
WHERE s.id IS NULL OR r.found IS NULL OR (temp_media, temp_max, temp_min) IS DISTINCT FROM (media, maxima, minima)
"""

NEIGHBOUR_CHECK_SQL = """
WITH p AS (SELECT DISTINCT ON (city_id) city_id, radians(latitude) AS la, radians(longitude) AS lo
           FROM weather_locations WHERE city_id IS NOT NULL ORDER BY city_id, location_id),
d AS (SELECT a.city_id, b.city_id AS neighbour_id,
             2 * 6371 * asin(sqrt(sin((b.la - a.la) / 2) ** 2 + cos(a.la) * cos(b.la) * sin((b.lo - a.lo) / 2) ** 2)) AS km
      FROM p a JOIN p b ON a.city_id <> b.city_id),
n AS (SELECT DISTINCT ON (city_id) * FROM d WHERE km IS NOT NULL ORDER BY city_id, km, neighbour_id),
h AS (SELECT city_id, epoch_us(coletado_em) // 3600000000 AS hour, avg(temperatura) AS t FROM weather_history
      WHERE city_id IS NOT NULL AND coletado_em IS NOT NULL AND temperatura IS NOT NULL GROUP BY ALL),
c AS (SELECT n.city_id, count(*) AS hours, avg(a.t - b.t) AS mean_diff
      FROM n JOIN h a ON a.city_id = n.city_id JOIN h b ON b.city_id = n.neighbour_id AND b.hour = a.hour GROUP BY ALL)
SELECT p.city_id, neighbour_id, km AS distance_km, coalesce(hours, 0) AS hours, mean_diff
FROM p LEFT JOIN n USING (city_id) LEFT JOIN c USING (city_id)
"""
