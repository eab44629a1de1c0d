"""Analytics over the observation history: calendars, gaps, extremes, rolling
statistics, data quality and approximate summaries.

Aggregates use partial (map-side) aggregation, so a hot city is pre-reduced in
every task before the shuffle. Ordered-series logic is split by day (see
:mod:`skyledger.operators.sequence` and :mod:`skyledger.operators.rolling`) or
runs on per-day/per-hour aggregates whose size is bounded by the time span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.labels import WIND_SECTORS, cloud_label, wind_sector_index
from skyledger.functions.numeric import rounded
from skyledger.functions.text import normal_form_udf
from skyledger.functions.time import day_of, hour_of, hour_start, month_of, offset_hour, seconds_between
from skyledger.operators.rolling import trailing_count_mean
from skyledger.operators.sequence import shift_within
from skyledger.plans.gold import CITY, TS, observations, trend_rows
from skyledger.sources import tables

GAP_SECONDS = 3 * 3600
HOT_DAY_CELSIUS = 32.0


def monthly_temperature_summary(history: DataFrame) -> DataFrame:
    t = F.col("temperatura")
    monthly = (observations(history)
               .groupBy(CITY, month_of(TS).alias("month"))
               .agg(F.count(F.lit(1)).alias("observations"), F.count(t).alias("readings"),
                    F.avg(t).alias("temp_media"), F.max(t).alias("temp_max"),
                    F.min(t).alias("temp_min")))
    return rounded(monthly, "temp_media")


def hourly_climatology(history: DataFrame) -> DataFrame:
    """Typical daily cycle per city, in local hours from the stored UTC offset."""
    hourly = (observations(history).filter(F.col("fuso_horario").isNotNull())
              .groupBy(CITY, offset_hour(TS, "fuso_horario").alias("local_hour"))
              .agg(F.count(F.lit(1)).alias("observations"),
                   F.avg("temperatura").alias("temp_mean"),
                   F.avg("feels_like").alias("feels_mean")))
    return rounded(hourly, "temp_mean", "feels_mean")


def data_completeness(history: DataFrame) -> DataFrame:
    """Hours of each UTC day with at least one observation, as a 24-bit mask per
    group, so the aggregate stays a hash aggregate with map-side combining."""
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1), hour_of(TS)))
    return (observations(history)
            .groupBy(CITY, day_of(TS).alias("data"))
            .agg(F.bit_count(mask).cast("int").alias("hours_covered"),
                 F.count(F.lit(1)).alias("observations"))
            .select(CITY, "data", "hours_covered",
                    (F.lit(24) - F.col("hours_covered")).alias("hours_missing"), "observations"))


def observation_gaps(history: DataFrame, min_gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Stretches longer than ``min_gap_seconds`` without observations, per city.

    Consecutive rows at the same instant differ by zero, so no distinct step is
    needed before taking each row's predecessor.
    """
    obs = observations(history).select(CITY, TS)
    shifted = shift_within(obs, [CITY], day_of(TS), [TS], TS, "gap_start")
    gaps = shifted.withColumn("gap_seconds", seconds_between("gap_start", TS))
    exact = F.unix_micros(TS) - F.unix_micros("gap_start")
    return (gaps.filter(exact > min_gap_seconds * 1_000_000)
            .select(CITY, "gap_start", F.col(TS).alias("gap_end"), "gap_seconds"))


def hottest_cities_daily(history: DataFrame, top: int = 10) -> DataFrame:
    """Per UTC day, the ``top`` cities by maximum temperature (ties by name)."""
    daily = (observations(history).filter(F.col("temperatura").isNotNull())
             .groupBy(day_of(TS).alias("data"), CITY)
             .agg(F.max("temperatura").alias("temp_max")))
    w = Window.partitionBy("data").orderBy(F.desc("temp_max"), F.asc(CITY))
    return (daily.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= top)
            .select("data", F.col("rank").cast("int"), CITY, "temp_max"))


def pressure_alerts_daily(history: DataFrame) -> DataFrame:
    kept = (trend_rows(history)
            .groupBy(CITY, "_day", TS)
            .agg(F.min_by("variacao", F.struct("id", "_pos")).alias("change")))
    change = F.col("change")
    return (kept.groupBy(CITY, F.col("_day").alias("data"))
            .agg(F.count_if(change < -2).alias("falling"), F.count_if(change > 2).alias("rising"),
                 F.min(F.when(change < 0, change)).cast("int").alias("largest_drop")))


def rolling_24h_temperature(history: DataFrame) -> DataFrame:
    obs = observations(history).select("id", CITY, TS, "temperatura")
    return trailing_count_mean(obs, [CITY], TS, "temperatura", 24 * 3600,
                               count_col="readings", mean_col="mean_24h").select(
        "id", CITY, TS, "readings", "mean_24h")


def city_records(history: DataFrame) -> DataFrame:
    t = F.col("temperatura")
    return (observations(history).filter(t.isNotNull())
            .groupBy(CITY)
            .agg(F.max(t).alias("record_high"), F.min_by(TS, F.struct(-t, F.col(TS))).alias("high_at"),
                 F.min(t).alias("record_low"), F.min_by(TS, F.struct(t, F.col(TS))).alias("low_at"),
                 F.count(F.lit(1)).alias("readings")))


def latest_observation_per_city(history: DataFrame) -> DataFrame:
    cols = ["id", TS, "temperatura", "feels_like", "pressure", "weather_main",
            "weather_description"]
    return (observations(history)
            .groupBy(CITY)
            .agg(F.max_by(F.struct(*cols), F.struct(TS, "id")).alias("r"))
            .select(CITY, *[F.col(f"r.{c}").alias(c) for c in cols]))


def cloud_label_recheck(history: DataFrame) -> DataFrame:
    expected = cloud_label("nuvens_cobertura")
    return (history.withColumn("expected", expected)
            .filter(~F.col("condicao_nuvens").eqNullSafe(F.col("expected")))
            .select("id", "nuvens_cobertura", F.col("condicao_nuvens").alias("stored"), "expected"))


def condition_vocabulary(history: DataFrame) -> DataFrame:
    """Spellings of each description and their normal form; the Python normaliser
    runs on the distinct spellings only."""
    spellings = (history.filter(F.col("weather_description").isNotNull())
                 .groupBy("weather_description").agg(F.count(F.lit(1)).alias("rows")))
    normal = spellings.withColumn("normal", normal_form_udf("weather_description"))
    return normal.select(
        "weather_description", "normal", "rows",
        F.count(F.lit(1)).over(Window.partitionBy("normal")).alias("variants"))


def duplicate_observations(history: DataFrame) -> DataFrame:
    """Rows loaded more than once: equal in every column but the id."""
    rest = [c for c in history.columns if c != "id"]
    return (history.groupBy(*rest)
            .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2)
            .select("first_id", "copies", CITY, TS))


def daylight_hours(history: DataFrame) -> DataFrame:
    rise, sets = F.col("nascer_sol"), F.col("por_sol")
    return (history.filter(F.col("city_id").isNotNull() & rise.isNotNull() & sets.isNotNull()
                           & (sets > rise))
            .groupBy("city_id", "nascer_sol")
            .agg(F.max("por_sol").alias("por_sol"), F.count(F.lit(1)).alias("observations"))
            .select("city_id", "nascer_sol", "por_sol",
                    F.floor(seconds_between("nascer_sol", "por_sol") / 60).cast("long")
                    .alias("daylight_minutes"), "observations"))


def sunrise_drift(history: DataFrame) -> DataFrame:
    """Per place and sunrise: daylight minutes and the change since the place's
    previous sunrise, to spot wrong stored sunrise or sunset times. Runs on the
    daylight aggregate (one row per place and sunrise, bounded by the span)."""
    daily = daylight_hours(history)
    prev = F.lag("daylight_minutes").over(Window.partitionBy("city_id").orderBy("nascer_sol"))
    return daily.select("city_id", "nascer_sol", "daylight_minutes",
                        prev.alias("previous_minutes"),
                        (F.col("daylight_minutes") - prev).alias("change_minutes"))


def wind_summary(history: DataFrame) -> DataFrame:
    """Mean speed, strongest gust and prevailing sector per city and UTC day.

    Sector counts are eight conditional counts in the same hash aggregate; the
    prevailing one is the largest count, ties to the earlier sector.
    """
    sector = wind_sector_index("vento_direcao")
    counts = [F.count_if(sector == i).alias(f"_s{i}") for i in range(len(WIND_SECTORS))]
    agg = (observations(history)
           .groupBy(CITY, day_of(TS).alias("data"))
           .agg(F.avg("vento_velocidade").alias("mean_speed"),
                F.max("vento_rajada").alias("max_gust"), *counts))
    best = F.array_max(F.array(*[F.struct(F.col(f"_s{i}").alias("n"), F.lit(-i).alias("i"))
                                 for i in range(len(WIND_SECTORS))]))
    names = F.array(*[F.lit(s) for s in WIND_SECTORS])
    prevailing = F.when(best.getField("n") > 0, F.element_at(names, 1 - best.getField("i")))
    return rounded(agg.select(CITY, "data", "mean_speed", "max_gust", prevailing.alias("prevailing")),
                   "mean_speed")


def heat_wave_streaks(history: DataFrame, threshold: float = HOT_DAY_CELSIUS,
                      min_days: int = 3) -> DataFrame:
    """Runs of consecutive hot UTC days per city (gaps and islands over daily maxima,
    whose count per city is bounded by the time span)."""
    daily = (observations(history).filter(F.col("temperatura").isNotNull())
             .groupBy(CITY, day_of(TS).alias("data"))
             .agg(F.max("temperatura").alias("tmax"))
             .filter(F.col("tmax") >= threshold))
    island = F.date_sub("data", F.row_number().over(Window.partitionBy(CITY).orderBy("data")))
    return (daily.withColumn("_island", island)
            .groupBy(CITY, "_island")
            .agg(F.min("data").alias("start_date"), F.max("data").alias("end_date"),
                 F.count(F.lit(1)).cast("int").alias("days"), F.max("tmax").alias("peak"))
            .filter(F.col("days") >= min_days)
            .select(CITY, "start_date", "end_date", "days", "peak"))


def temperature_anomalies(history: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Readings more than ``z_limit`` population standard deviations from the
    city's mean for that calendar month (all years). The baseline has at most
    12 rows per city; adaptive execution broadcasts it once its size is known."""
    obs = (observations(history).filter(F.col("temperatura").isNotNull())
           .withColumn("_month", F.month(day_of(TS))))
    base = obs.groupBy(CITY, "_month").agg(F.avg("temperatura").alias("mean"),
                                           F.stddev_pop("temperatura").alias("std"))
    z = (F.col("temperatura") - F.col("mean")) / F.col("std")
    return (obs.join(base, [CITY, "_month"])
            .filter((F.col("std") > 0) & (F.abs(z) > z_limit))
            .select("id", CITY, TS, "temperatura", "mean", "std", z.alias("z")))


def hourly_temperature_fill(history: DataFrame) -> DataFrame:
    """Regular hourly series per city, hours without readings interpolated linearly.

    Work is on hourly means: one row per city and hour, bounded by the time span.
    """
    hourly = (observations(history).filter(F.col("temperatura").isNotNull())
              .groupBy(CITY, hour_start(TS).alias("hour_start"))
              .agg(F.avg("temperatura").alias("_mean")))
    spans = hourly.groupBy(CITY).agg(F.min("hour_start").alias("_lo"), F.max("hour_start").alias("_hi"))
    grid = spans.select(CITY, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR")))
                        .alias("hour_start"))
    full = grid.join(hourly, [CITY, "hour_start"], "left")
    # Both neighbours use running frames (unbounded preceding to current row),
    # which Spark evaluates incrementally; the next known hour is the running
    # last value in descending order.
    running = Window.unboundedPreceding, 0
    forward = Window.partitionBy(CITY).orderBy(F.asc("hour_start")).rowsBetween(*running)
    backward = Window.partitionBy(CITY).orderBy(F.desc("hour_start")).rowsBetween(*running)
    known = F.when(F.col("_mean").isNotNull(), F.struct(F.unix_seconds("hour_start").alias("t"),
                                                        F.col("_mean").alias("v")))
    prev = F.last(known, ignorenulls=True).over(forward)
    nxt = F.last(known, ignorenulls=True).over(backward)
    full = full.withColumn("_p", prev).withColumn("_n", nxt)
    t = F.unix_seconds("hour_start")
    frac = (t - F.col("_p.t")) / (F.col("_n.t") - F.col("_p.t"))
    interp = F.col("_p.v") + (F.col("_n.v") - F.col("_p.v")) * frac
    return full.select(
        CITY, "hour_start",
        F.when(F.col("_mean").isNotNull(), F.col("_mean")).otherwise(interp).alias("temp"),
        F.col("_mean").isNull().alias("filled"))


def daily_humidity_summary(history: DataFrame) -> DataFrame:
    """Per city and UTC day: rounded mean, highest and lowest relative humidity,
    the number of readings and the UTC hour of the most humid reading (earliest,
    then lowest id, on ties; null when the day has no reading)."""
    h = F.col("humidity")
    wettest = F.min_by(hour_of(TS), F.struct(h.isNull(), -h, F.col(TS), F.col("id")))
    daily = (observations(history)
             .groupBy(CITY, day_of(TS).alias("data"))
             .agg(F.avg(h).alias("humidity_mean"), F.max(h).alias("humidity_max"),
                  F.min(h).alias("humidity_min"), F.count(h).alias("readings"),
                  wettest.alias("_wettest")))
    return rounded(daily.select(CITY, "data", "humidity_mean", "humidity_max", "humidity_min",
                                "readings",
                                F.when(F.col("readings") > 0, F.col("_wettest"))
                                .alias("hora_mais_umida")),
                   "humidity_mean")


def column_profile(history: DataFrame) -> DataFrame:
    """Name, position, type and non-null count of every column, in one pass."""
    counts = history.agg(F.count(F.lit(1)).alias("_rows"),
                         *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(history.columns)])
    meta = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"_c{i}").alias("non_null"))
                     for i, f in enumerate(history.schema.fields)])
    return (counts.select(F.inline(meta), F.col("_rows").alias("rows"))
            .select("position", "column_name", "data_type", "non_null", "rows"))


def history_preview(history: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ids (a distributed top-n, not a sort)."""
    return history.orderBy("id").limit(n)


def approx_temperature_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th percentile per city and UTC month; rank error at most
    n / ``accuracy`` (Greenwald-Khanna sketch, one per group)."""
    t = F.col("temperatura")
    q = F.percentile_approx(t, [0.1, 0.5, 0.9], accuracy)
    return (observations(history).filter(t.isNotNull())
            .groupBy(CITY, month_of(TS).alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(CITY, "month", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def approx_distinct_descriptions(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (history.filter(F.col(CITY).isNotNull() & F.col("weather_description").isNotNull())
            .groupBy(CITY)
            .agg(F.approx_count_distinct("weather_description", rsd).alias("distinct_estimate")))


def approx_active_hours(history: DataFrame, rsd: float = 0.005) -> DataFrame:
    return (observations(history)
            .groupBy(CITY)
            .agg(F.approx_count_distinct(hour_start(TS), rsd).alias("hours_estimate"),
                 F.count(F.lit(1)).alias("rows")))


# Jobs over a data folder.

def _on_history(transform):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return transform(tables.history(spark, data_dir))
    job.__name__ = f"run_{transform.__name__}"
    job.__doc__ = f"Run :func:`{transform.__name__}` on the folder's weather_history table."
    return job


run_monthly_temperature_summary = _on_history(monthly_temperature_summary)
run_hourly_climatology = _on_history(hourly_climatology)
run_data_completeness = _on_history(data_completeness)
run_observation_gaps = _on_history(observation_gaps)
run_hottest_cities_daily = _on_history(hottest_cities_daily)
run_pressure_alerts_daily = _on_history(pressure_alerts_daily)
run_rolling_24h_temperature = _on_history(rolling_24h_temperature)
run_city_records = _on_history(city_records)
run_latest_observation_per_city = _on_history(latest_observation_per_city)
run_cloud_label_recheck = _on_history(cloud_label_recheck)
run_condition_vocabulary = _on_history(condition_vocabulary)
run_duplicate_observations = _on_history(duplicate_observations)
run_daylight_hours = _on_history(daylight_hours)
run_wind_summary = _on_history(wind_summary)
run_heat_wave_streaks = _on_history(heat_wave_streaks)
run_temperature_anomalies = _on_history(temperature_anomalies)
run_hourly_temperature_fill = _on_history(hourly_temperature_fill)
run_daily_humidity_summary = _on_history(daily_humidity_summary)
run_sunrise_drift = _on_history(sunrise_drift)
run_column_profile = _on_history(column_profile)
run_history_preview = _on_history(history_preview)
run_approx_temperature_quantiles = _on_history(approx_temperature_quantiles)
run_approx_distinct_descriptions = _on_history(approx_distinct_descriptions)
run_approx_active_hours = _on_history(approx_active_hours)


# Expected-result SQL (DuckDB dialect) for the queries whose result is fully stated.

_R2 = "round(cast(printf('%.14e', {x}) as decimal(38,18)), 2)::double"
_DAY = "cast(timezone('UTC', coletado_em) as date)"
_HOUR = "cast(hour(timezone('UTC', coletado_em)) as integer)"
_OBS = "weather_history WHERE city_nome IS NOT NULL AND coletado_em IS NOT NULL"

MONTHLY_TEMPERATURE_SUMMARY_SQL = f"""
SELECT city_nome, cast(date_trunc('month', {_DAY}) as date) AS month,
       count(*) AS observations, count(temperatura) AS readings,
       {_R2.format(x='avg(temperatura)')} AS temp_media,
       max(temperatura) AS temp_max, min(temperatura) AS temp_min
FROM {_OBS} GROUP BY 1, 2
"""

HOURLY_CLIMATOLOGY_SQL = f"""
SELECT city_nome,
       cast(((epoch(coletado_em)::bigint + fuso_horario) // 3600) % 24 AS integer) AS local_hour,
       count(*) AS observations,
       {_R2.format(x='avg(temperatura)')} AS temp_mean,
       {_R2.format(x='avg(feels_like)')} AS feels_mean
FROM {_OBS} AND fuso_horario IS NOT NULL GROUP BY 1, 2
"""

DATA_COMPLETENESS_SQL = f"""
SELECT city_nome, {_DAY} AS data, cast(count(DISTINCT {_HOUR}) AS integer) AS hours_covered,
       cast(24 - count(DISTINCT {_HOUR}) AS integer) AS hours_missing, count(*) AS observations
FROM {_OBS} GROUP BY 1, 2
"""

OBSERVATION_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT city_nome, coletado_em FROM {_OBS}),
l AS (SELECT city_nome, lag(coletado_em) OVER (PARTITION BY city_nome ORDER BY coletado_em) AS gap_start,
             coletado_em AS gap_end FROM d)
SELECT city_nome, gap_start, gap_end,
       cast((epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS bigint) AS gap_seconds
FROM l WHERE epoch_us(gap_end) - epoch_us(gap_start) > 10800000000
"""

HOTTEST_CITIES_DAILY_SQL = f"""
WITH d AS (SELECT {_DAY} AS data, city_nome, max(temperatura) AS temp_max
           FROM {_OBS} AND temperatura IS NOT NULL GROUP BY 1, 2),
r AS (SELECT data, cast(row_number() OVER (PARTITION BY data ORDER BY temp_max DESC, city_nome) AS integer)
             AS rank, city_nome, temp_max FROM d)
SELECT * FROM r WHERE rank <= 10
"""

PRESSURE_ALERTS_DAILY_SQL = f"""
WITH o AS (
  SELECT id, city_nome, coletado_em,
         pressure - lag(pressure) OVER (PARTITION BY city_nome ORDER BY coletado_em, id) AS change
  FROM {_OBS}),
k AS (SELECT *, row_number() OVER (PARTITION BY city_nome, coletado_em ORDER BY id) AS rn FROM o)
SELECT city_nome, {_DAY} AS data, count(*) FILTER (WHERE change < -2) AS falling,
       count(*) FILTER (WHERE change > 2) AS rising,
       cast(min(CASE WHEN change < 0 THEN change END) AS integer) AS largest_drop
FROM k WHERE rn = 1 GROUP BY 1, 2
"""

ROLLING_24H_TEMPERATURE_SQL = f"""
SELECT id, city_nome, coletado_em,
       count(temperatura) OVER w AS readings, avg(temperatura) OVER w AS mean_24h
FROM {_OBS}
WINDOW w AS (PARTITION BY city_nome ORDER BY epoch_us(coletado_em)
             RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
"""

CITY_RECORDS_SQL = f"""
WITH o AS (SELECT * FROM {_OBS} AND temperatura IS NOT NULL),
m AS (SELECT city_nome, max(temperatura) AS record_high, min(temperatura) AS record_low,
             count(*) AS readings FROM o GROUP BY 1)
SELECT m.city_nome, m.record_high,
       (SELECT min(coletado_em) FROM o WHERE o.city_nome = m.city_nome AND o.temperatura = m.record_high) AS high_at,
       m.record_low,
       (SELECT min(coletado_em) FROM o WHERE o.city_nome = m.city_nome AND o.temperatura = m.record_low) AS low_at,
       m.readings
FROM m
"""

LATEST_OBSERVATION_PER_CITY_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY city_nome ORDER BY coletado_em DESC, id DESC) AS rn
           FROM {_OBS})
SELECT city_nome, id, coletado_em, temperatura, feels_like, pressure, weather_main, weather_description
FROM r WHERE rn = 1
"""

CLOUD_LABEL_RECHECK_SQL = """
WITH e AS (
  SELECT id, nuvens_cobertura, condicao_nuvens AS stored,
         CASE WHEN nuvens_cobertura > -1 AND nuvens_cobertura <= 10 THEN 'céu limpo'
              WHEN nuvens_cobertura > 10 AND nuvens_cobertura <= 25 THEN 'poucas nuvens'
              WHEN nuvens_cobertura > 25 AND nuvens_cobertura <= 50 THEN 'nuvens dispersas'
              WHEN nuvens_cobertura > 50 AND nuvens_cobertura <= 84 THEN 'nublado'
              WHEN nuvens_cobertura > 84 AND nuvens_cobertura <= 100 THEN 'totalmente nublado'
         END AS expected
  FROM weather_history)
SELECT * FROM e WHERE stored IS DISTINCT FROM expected
"""

DUPLICATE_OBSERVATIONS_SQL = """
SELECT min(id) AS first_id, count(*) AS copies, city_nome, coletado_em
FROM weather_history
GROUP BY weather_id, weather_main, weather_description, coletado_em, city_id, city_nome,
         temperatura, feels_like, temp_min, temp_max, pressure, humidity, pressao_nivel_mar,
         pressao_solo, visibilidade, vento_velocidade, vento_direcao, vento_rajada,
         nuvens_cobertura, condicao_nuvens, http_status, status_descricao, nascer_sol, por_sol,
         sys_type, sys_id, pais, fuso_horario, longitude, latitude, estacao_base
HAVING count(*) >= 2
"""

DAYLIGHT_HOURS_SQL = """
SELECT city_id, nascer_sol, max(por_sol) AS por_sol,
       cast((epoch_us(max(por_sol)) - epoch_us(nascer_sol)) // 60000000 AS bigint) AS daylight_minutes,
       count(*) AS observations
FROM weather_history
WHERE city_id IS NOT NULL AND nascer_sol IS NOT NULL AND por_sol IS NOT NULL AND por_sol > nascer_sol
GROUP BY 1, 2
"""

WIND_SUMMARY_SQL = f"""
WITH o AS (
  SELECT city_nome, {_DAY} AS data, vento_velocidade, vento_rajada,
         CASE WHEN vento_direcao BETWEEN 0 AND 359
              THEN cast(floor((vento_direcao + 22.5) / 45) AS integer) % 8 END AS sector
  FROM {_OBS}),
s AS (SELECT city_nome, data, sector, count(*) AS n FROM o WHERE sector IS NOT NULL GROUP BY ALL),
p AS (SELECT city_nome, data, sector,
             row_number() OVER (PARTITION BY city_nome, data ORDER BY n DESC, sector) AS rn FROM s),
a AS (SELECT city_nome, data, {_R2.format(x='avg(vento_velocidade)')} AS mean_speed,
             max(vento_rajada) AS max_gust FROM o GROUP BY 1, 2)
SELECT a.city_nome, a.data, a.mean_speed, a.max_gust,
       ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][p.sector + 1] AS prevailing
FROM a LEFT JOIN p ON p.city_nome = a.city_nome AND p.data = a.data AND p.rn = 1
"""

HEAT_WAVE_STREAKS_SQL = f"""
WITH d AS (SELECT city_nome, {_DAY} AS data, max(temperatura) AS tmax
           FROM {_OBS} AND temperatura IS NOT NULL GROUP BY 1, 2 HAVING max(temperatura) >= 32.0),
g AS (SELECT *, data - cast(row_number() OVER (PARTITION BY city_nome ORDER BY data) AS integer) AS grp FROM d)
SELECT city_nome, min(data) AS start_date, max(data) AS end_date, cast(count(*) AS integer) AS days,
       max(tmax) AS peak
FROM g GROUP BY city_nome, grp HAVING count(*) >= 3
"""

TEMPERATURE_ANOMALIES_SQL = f"""
WITH o AS (SELECT *, month(timezone('UTC', coletado_em)) AS m FROM {_OBS} AND temperatura IS NOT NULL),
b AS (SELECT city_nome, m, avg(temperatura) AS mean, stddev_pop(temperatura) AS std FROM o GROUP BY 1, 2)
SELECT o.id, o.city_nome, o.coletado_em, o.temperatura, b.mean, b.std,
       (o.temperatura - b.mean) / b.std AS z
FROM o JOIN b USING (city_nome, m)
WHERE b.std > 0 AND abs((o.temperatura - b.mean) / b.std) > 3
"""

HOURLY_TEMPERATURE_FILL_SQL = f"""
WITH h AS (SELECT city_nome, date_trunc('hour', timezone('UTC', coletado_em)) AS hs,
                  avg(temperatura) AS v FROM {_OBS} AND temperatura IS NOT NULL GROUP BY 1, 2),
g AS (SELECT city_nome, unnest(generate_series(min(hs), max(hs), INTERVAL 1 HOUR)) AS hs FROM h GROUP BY 1),
p AS (SELECT g.city_nome, g.hs, h.hs AS ph, h.v AS pv
      FROM g ASOF JOIN h ON g.city_nome = h.city_nome AND g.hs >= h.hs),
n AS (SELECT g.city_nome, g.hs, h.hs AS nh, h.v AS nv
      FROM g ASOF JOIN h ON g.city_nome = h.city_nome AND g.hs <= h.hs)
SELECT p.city_nome, p.hs AT TIME ZONE 'UTC' AS hour_start,
       CASE WHEN p.ph = p.hs THEN p.pv
            ELSE p.pv + (n.nv - p.pv) * (epoch(p.hs) - epoch(p.ph)) / (epoch(n.nh) - epoch(p.ph)) END AS temp,
       p.ph <> p.hs AS filled
FROM p JOIN n ON n.city_nome = p.city_nome AND n.hs = p.hs
"""

HISTORY_PREVIEW_SQL = "SELECT * FROM weather_history ORDER BY id LIMIT 5"

DAILY_HUMIDITY_SUMMARY_SQL = f"""
WITH o AS (SELECT *, {_DAY} AS data, {_HOUR} AS hora FROM {_OBS}),
s AS (SELECT city_nome, data, {_R2.format(x='avg(humidity)')} AS humidity_mean,
             max(humidity) AS humidity_max, min(humidity) AS humidity_min,
             count(humidity) AS readings FROM o GROUP BY 1, 2),
w AS (SELECT city_nome, data, hora,
             row_number() OVER (PARTITION BY city_nome, data
                                ORDER BY humidity DESC NULLS LAST, coletado_em, id) AS rn FROM o)
SELECT s.*, CASE WHEN s.readings > 0 THEN w.hora END AS hora_mais_umida
FROM s JOIN w ON w.city_nome = s.city_nome AND w.data = s.data AND w.rn = 1
"""

SUNRISE_DRIFT_SQL = DAYLIGHT_HOURS_SQL.replace("SELECT city_id", "WITH d AS (SELECT city_id", 1) + """)
SELECT city_id, nascer_sol, daylight_minutes,
       lag(daylight_minutes) OVER (PARTITION BY city_id ORDER BY nascer_sol) AS previous_minutes,
       daylight_minutes - lag(daylight_minutes) OVER (PARTITION BY city_id ORDER BY nascer_sol)
         AS change_minutes
FROM d
"""
