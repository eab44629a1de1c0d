"""Analytics over single stations and their neighbours: pressure tendency, estimates from
near places, shifts of level, stored profiles and sequences of conditions."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.labels import trend_label
from skyledger.functions.time import day_of
from skyledger.operators.asof import nearest_before
from skyledger.session import scratch_dir
from skyledger.sources import tables
from skyledger.sources.warehouse import Warehouse

HOUR = 3600
PROFILES = "city_day_profiles"
#: Size parameters of the stored sketches: ranks within 0.5 % or so, counts within 2 %.
RANK_SIZE, COUNT_SIZE = 800, 12
#: Square hPa that a change of level must save to count as one.
SHIFT_COST = 600.0


def pressure_tendency(history: DataFrame) -> DataFrame:
    """Per observation the pressure change against the reading of the same station nearest
    to three hours earlier, two to four hours off."""
    rows = (history.where("city_id IS NOT NULL AND coletado_em IS NOT NULL AND pressure IS NOT NULL")
            .select("id", "city_id", "coletado_em", "pressure"))
    found = nearest_before(rows, ["city_id"], "coletado_em", "id", ["pressure"], 3 * HOUR, HOUR, "_earlier")
    change = F.col("pressure") - F.col("_earlier.pressure")
    return found.select("id", "city_id", "coletado_em", "pressure", F.col("_earlier.id").alias("earlier_id"),
                        change.alias("variacao"), trend_label(change).alias("tendencia"))


def store_day_profiles(history: DataFrame, warehouse: Warehouse) -> None:
    """One small row per city and day: number of readings, a sketch of their temperatures
    and one of the descriptions. Days present in ``history`` are replaced."""
    rows = history.where("city_nome IS NOT NULL AND coletado_em IS NOT NULL AND temperatura IS NOT NULL")
    profiles = rows.groupBy("city_nome", day_of("coletado_em").alias("data")).agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("temperatura", RANK_SIZE).alias("temperatures"),
        F.hll_sketch_agg("weather_description", COUNT_SIZE).alias("descriptions"))
    warehouse.replace(profiles, PROFILES, ["data"])


def profile_of_days(warehouse: Warehouse, days: int = 30) -> DataFrame:
    """Per city and stored day, approximate temperature percentiles and number of
    descriptions over that day and the ones before, ``days`` in all: from the stored
    profiles alone."""
    stored = warehouse.read(PROFILES)
    covering = stored.select("city_nome", F.explode(F.sequence("data", F.date_add("data", days - 1))).alias("data"),
                             "n", "temperatures", "descriptions")
    merged = covering.groupBy("city_nome", "data").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("temperatures", RANK_SIZE).alias("t"),
        F.hll_union_agg("descriptions").alias("d"))
    ranks = [F.kll_sketch_get_quantile_double("t", F.lit(q)).alias(name) for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9))]
    return (merged.join(stored.select("city_nome", "data"), ["city_nome", "data"], "left_semi")
            .select("city_nome", "data", "n", *ranks, F.hll_sketch_estimate("d").alias("descriptions")))


def level_periods(values: np.ndarray, cost: float) -> list[int]:
    """Where to cut a series into periods of one level, so that the squared distances to
    each period's mean plus ``cost`` per period are smallest; starts with 0."""
    n = len(values)
    total, square = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values - values[0], (values - values[0]) ** 2))
    best, cut = np.zeros(n + 1), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        size = end - np.arange(end)
        spread = square[end] - square[:end] - (total[end] - total[:end]) ** 2 / size
        sums = best[:end] + np.maximum(spread, 0) + cost
        cut[end] = np.argmin(sums)
        best[end] = sums[cut[end]]
    cuts = [cut[n]]
    while cuts[-1]:
        cuts.append(cut[cuts[-1]])
    return [int(c) for c in reversed(cuts)]


def _periods(cost: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("data", ignore_index=True)
        values = days["mean"].to_numpy(float)
        cuts = level_periods(values, cost)
        means = [values[a:b].mean() for a, b in zip(cuts, [*cuts[1:], len(values)])]
        return pd.DataFrame({
            "city_id": days.city_id[0], "starts": days.data[cuts].values, "days": np.diff([*cuts, len(values)]),
            "mean_pressure": means, "change": [None, *np.diff(means)]}).astype({"change": float})
    return run


def station_shifts(history: DataFrame, cost: float = SHIFT_COST) -> DataFrame:
    """Periods in which a station's daily mean pressure kept one level; a second period
    means that the station moved or its sensor changed. A task sees one row per day."""
    daily = (history.where("city_id IS NOT NULL AND coletado_em IS NOT NULL AND pressure IS NOT NULL")
             .groupBy("city_id", day_of("coletado_em").alias("data")).agg(F.avg("pressure").alias("mean")))
    return daily.groupBy("city_id").applyInPandas(
        _periods(cost), "city_id int, starts date, days long, mean_pressure double, change double")


def _estimates(places: pd.DataFrame, k: int, block: int = 256) -> Callable[[pd.DataFrame], pd.DataFrame]:
    lat, lon = np.radians(places.latitude.to_numpy(float)), np.radians(places.longitude.to_numpy(float))

    def run(day: pd.DataFrame) -> pd.DataFrame:
        measured = places.city_id.map(day.set_index("city_id")["mean"]).to_numpy(float)
        known = np.flatnonzero(~np.isnan(measured))
        estimate, used = np.full(len(places), np.nan), np.zeros(len(places), int)
        for a in range(0, len(places), block):
            own = np.arange(a, min(a + block, len(places)))
            # Haversines order places as great-circle distances do.
            far = (np.sin((lat[own, None] - lat[known]) / 2) ** 2
                   + np.cos(lat[own, None]) * np.cos(lat[known]) * np.sin((lon[own, None] - lon[known]) / 2) ** 2)
            far[own[:, None] == known] = np.inf
            nearest = np.argsort(far, axis=1, kind="stable")[:, :k]  # places are sorted by id
            there = np.isfinite(np.take_along_axis(far, nearest, axis=1))
            used[own] = there.sum(axis=1)
            sums = np.where(there, measured[known][nearest], 0).sum(axis=1)
            estimate[own] = np.divide(sums, used[own], out=np.full(len(own), np.nan), where=used[own] > 0)
        return pd.DataFrame({"city_id": places.city_id, "data": day.data.iloc[0], "measured": measured,
                             "estimate": estimate, "stations": used})
    return run


def temperature_estimates(history: DataFrame, locations: DataFrame, k: int = 5) -> DataFrame:
    """Per place and date its own mean temperature and the mean of the ``k`` nearest other
    places that have one.

    Dates are searched side by side, each over the list of places, which is short and
    doesn't grow with the observations.
    """
    places = (locations.where("city_id IS NOT NULL").groupBy("city_id")
              .agg(F.min_by(F.struct("latitude", "longitude"), "location_id").alias("p"))
              .select("city_id", "p.*").toPandas().sort_values("city_id", ignore_index=True))
    daily = (history.where("city_id IS NOT NULL AND coletado_em IS NOT NULL AND temperatura IS NOT NULL")
             .groupBy("city_id", day_of("coletado_em").alias("data")).agg(F.avg("temperatura").alias("mean"))
             .join(F.broadcast(locations.select("city_id").distinct()), "city_id", "left_semi"))
    found = daily.groupBy("data").applyInPandas(
        _estimates(places, k), "city_id int, data date, measured double, estimate double, stations int")
    return found.select("city_id", "data", *[F.nanvl(c, F.lit(None)).alias(c) for c in ("measured", "estimate")], "stations")


def condition_sequences(history: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Patterns of two or three conditions that follow one another, others perhaps between,
    on at least ``least_share`` of all days of a city that saw more than one condition.

    A pattern is found by its earliest start: the first time of one condition, then the
    next time of another, then the last time of a third. So only such times are kept
    per day, not whole sequences.
    """
    day = ["city_nome", "data"]
    rows = (history.where("city_nome IS NOT NULL AND coletado_em IS NOT NULL AND weather_main IS NOT NULL")
            .select("city_nome", day_of("coletado_em").alias("data"), F.col("weather_main").alias("b"),
                    F.struct("coletado_em", "id").alias("at")))
    seen = (rows.groupBy(*day, F.col("b").alias("name")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
            .groupBy(*day).agg(F.collect_list(F.struct("name", "first", "last")).alias("seen")).where(F.size("seen") > 1))
    # The list of a day is joined again afterwards: here it would be sorted with every row.
    steps = (rows.join(seen, day).select(*day, "b", "at", F.explode("seen").alias("a"))
             .where((F.col("a.name") != F.col("b")) & (F.col("a.first") < F.col("at")))
             .groupBy(*day, F.col("a.name").alias("a"), "b").agg(F.min("at").alias("at")).join(seen, day))
    ends = F.filter("seen", lambda c: (c["name"] != F.col("b")) & (c["last"] > F.col("at")))
    start = F.concat_ws(" > ", "a", "b")
    patterns = F.concat(F.array(start), F.transform(ends, lambda c: F.concat_ws(" > ", start, c["name"])))
    days = seen.agg(F.count("*").alias("days"))
    return (steps.select(F.explode(patterns).alias("pattern")).groupBy("pattern").agg(F.count("*").alias("city_days"))
            .join(F.broadcast(days)).where(F.col("city_days") >= least_share * F.col("days"))
            .select("pattern", "city_days", (F.col("city_days") * 100.0 / F.col("days")).alias("share_pct")))


# Jobs over a data folder.

def run_pressure_tendency_3h(spark: SparkSession, data_dir: str) -> DataFrame:
    return pressure_tendency(tables.history(spark, data_dir))


def run_rolling_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    store_day_profiles(tables.history(spark, data_dir), warehouse)
    return profile_of_days(warehouse)


def run_temperature_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature_estimates(tables.history(spark, data_dir), tables.locations(spark, data_dir))


def run_condition_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return condition_sequences(tables.history(spark, data_dir))


# Expected-result SQL (DuckDB dialect).

PRESSURE_TENDENCY_3H_SQL = """
WITH o AS (SELECT row_number() OVER () AS n, id, city_id, coletado_em, pressure FROM weather_history
           WHERE city_id IS NOT NULL AND coletado_em IS NOT NULL AND pressure IS NOT NULL),
e AS (SELECT o.n, e.id AS earlier_id, e.pressure AS earlier,
             row_number() OVER (PARTITION BY o.n ORDER BY abs(epoch_us(o.coletado_em) - epoch_us(e.coletado_em) - 10800000000),
                                e.coletado_em, e.id) AS rn
      FROM o JOIN o e ON e.city_id = o.city_id AND e.coletado_em BETWEEN o.coletado_em - INTERVAL 4 HOUR AND o.coletado_em - INTERVAL 2 HOUR)
SELECT id, city_id, coletado_em, pressure, earlier_id, pressure - earlier AS variacao,
       CASE WHEN pressure - earlier < -2 THEN 'alerta: pressão caindo'
            WHEN pressure - earlier > 2 THEN 'melhora: pressão subindo' ELSE 'estável' END AS tendencia
FROM o LEFT JOIN (SELECT * FROM e WHERE rn = 1) USING (n)
"""

TEMPERATURE_ESTIMATES_SQL = """
WITH p AS (SELECT city_id, arg_min(latitude, location_id) AS lat, arg_min(longitude, location_id) AS lon
           FROM weather_locations WHERE city_id IS NOT NULL GROUP BY 1),
d AS (SELECT city_id, cast(timezone('UTC', coletado_em) AS date) AS data, avg(temperatura) AS t, any_value(lat) AS lat, any_value(lon) AS lon
      FROM weather_history JOIN p USING (city_id) WHERE coletado_em IS NOT NULL AND temperatura IS NOT NULL GROUP BY 1, 2),
n AS (SELECT p.city_id, d.data, d.t, row_number() OVER (PARTITION BY p.city_id, d.data ORDER BY
             pow(sin(radians(p.lat - d.lat) / 2), 2) + cos(radians(p.lat)) * cos(radians(d.lat)) * pow(sin(radians(p.lon - d.lon) / 2), 2),
             d.city_id) AS rn
      FROM p JOIN d ON p.city_id <> d.city_id),
e AS (SELECT city_id, data, avg(t) AS estimate, count(*) AS stations FROM n WHERE rn <= 5 GROUP BY 1, 2)
SELECT p.city_id, x.data, d.t AS measured, e.estimate, cast(coalesce(e.stations, 0) AS integer) AS stations
FROM p CROSS JOIN (SELECT DISTINCT data FROM d) x LEFT JOIN d ON d.city_id = p.city_id AND d.data = x.data
LEFT JOIN e ON e.city_id = p.city_id AND e.data = x.data
"""

CONDITION_SEQUENCES_SQL = """
WITH o AS (SELECT city_nome AS c, cast(timezone('UTC', coletado_em) AS date) AS d, weather_main AS m,
                  row_number() OVER (PARTITION BY city_nome, cast(timezone('UTC', coletado_em) AS date) ORDER BY coletado_em, id) AS n
           FROM weather_history WHERE city_nome IS NOT NULL AND coletado_em IS NOT NULL AND weather_main IS NOT NULL),
days AS (SELECT count(*) AS total FROM (SELECT 1 FROM o GROUP BY c, d HAVING count(DISTINCT m) > 1)),
two AS (SELECT DISTINCT c, d, a.m || ' > ' || b.m AS pattern FROM o a JOIN o b USING (c, d) WHERE a.n < b.n AND a.m <> b.m),
three AS (SELECT DISTINCT c, d, a.m || ' > ' || b.m || ' > ' || e.m AS pattern FROM o a JOIN o b USING (c, d) JOIN o e USING (c, d)
          WHERE a.n < b.n AND b.n < e.n AND a.m <> b.m AND b.m <> e.m)
SELECT pattern, count(*) AS city_days, count(*) * 100.0 / total AS share_pct
FROM (SELECT * FROM two UNION ALL SELECT * FROM three), days GROUP BY pattern, total HAVING count(*) >= 0.01 * total
"""
