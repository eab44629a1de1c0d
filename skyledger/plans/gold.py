"""The five summary (gold) tables and their variants, from the observation history.

All transforms add the city to every key, partition and join, so any number of
places can share one history. Top-1 picks ("hour of the hottest reading") are
fused into the daily aggregate with ``min_by`` over an ordering struct, so each
summary is one scan and one shuffle instead of a join of three scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.labels import trend_label
from skyledger.functions.numeric import round2, rounded
from skyledger.functions.time import UTC, day_of, hour_of
from skyledger.operators.sequence import shift_within
from skyledger.sources import tables

CITY = "city_nome"
TS = "coletado_em"


def observations(history: DataFrame) -> DataFrame:
    """History rows that can be placed in a city and a time bucket."""
    return history.filter(F.col(CITY).isNotNull() & F.col(TS).isNotNull())


def hottest_first(value: Column) -> Column:
    """Ordering struct for ``min_by``: null value first, then largest, then earliest, lowest id."""
    return F.struct(value.isNotNull(), -value, F.col(TS), F.col("id"))


def coldest_first(value: Column) -> Column:
    """Ordering struct for ``min_by``: smallest value first, nulls last, then earliest, lowest id."""
    return F.struct(value.isNull(), value, F.col(TS), F.col("id"))


def daily_temperature(history: DataFrame, tz: str | Column = UTC) -> DataFrame:
    """Per city and calendar day in ``tz``: rounded mean, maximum and minimum temperature."""
    t = F.col("temperatura")
    daily = (observations(history)
             .groupBy(CITY, day_of(TS, tz).alias("data"))
             .agg(F.avg(t).alias("temp_media"), F.max(t).alias("temp_max"),
                  F.min(t).alias("temp_min")))
    return rounded(daily, "temp_media")


def thermal_amplitude(history: DataFrame, tz: str | Column = UTC) -> DataFrame:
    """Per city and day: temperature range, hottest and coldest reading and their hours."""
    t = F.col("temperatura")
    hour = hour_of(TS, tz)
    return (observations(history)
            .groupBy(CITY, day_of(TS, tz).alias("data"))
            .agg((F.max(t) - F.min(t)).alias("amplitude"),
                 F.min_by(hour, hottest_first(t)).alias("hora_mais_quente"),
                 F.max(t).alias("temp_mais_quente"),
                 F.min_by(hour, coldest_first(t)).alias("hora_mais_fria"),
                 F.min(t).alias("temp_mais_fria")))


def trend_rows(history: DataFrame) -> DataFrame:
    """Every observation with ``variacao``, the pressure change since the same city's
    previous row (ordered by time and id, and where ids repeat by pressure and
    description, nulls last), before any de-duplication. ``_day`` is
    the UTC day the work was split by and ``_pos`` the row's position in it."""
    obs = observations(history).select("id", CITY, TS, "pressure", "weather_description")
    ties = {"_no_pressure": F.col("pressure").isNull(), "_no_text": F.col("weather_description").isNull()}
    order = [TS, "id", "_no_pressure", "pressure", "_no_text", "weather_description"]
    shifted = shift_within(obs.withColumns(ties), [CITY], day_of(TS), order, "pressure", "_prev_pressure",
                           keep_segment_as="_day", position_as="_pos").drop(*ties)
    return (shifted.withColumn("variacao", (F.col("pressure") - F.col("_prev_pressure")).cast("int"))
            .drop("_prev_pressure"))


def pressure_trend(history: DataFrame) -> DataFrame:
    """Per (city, time): pressure, change since the previous observation and trend label.

    Changes are computed over all rows first; where several rows share a city and
    an instant, only the one with the lowest id is kept (the first in order if
    ids repeat, so a repeated copy never replaces the real change with zero).
    """
    rows = trend_rows(history)
    kept = (rows.groupBy(CITY, "_day", TS)
            .agg(F.min_by(F.struct("pressure", "variacao", "weather_description"),
                         F.struct("id", "_pos"))
                 .alias("r")))
    return kept.select(CITY, TS, "r.pressure", "r.variacao",
                       trend_label(F.col("r.variacao")).alias("tendencia"),
                       "r.weather_description")


def condition_counts(history: DataFrame, *more: Column) -> DataFrame:
    """Observations ``n`` per city, hour of day, condition and description, and by the
    columns ``more``. Counts of separate rows add up, so a day's can be stored."""
    return (observations(history)
            .groupBy(CITY, hour_of(TS).alias("hora"), "weather_main", "weather_description", *more)
            .agg(F.count(F.lit(1)).alias("n")))


def pattern_of_counts(counts: DataFrame) -> DataFrame:
    """The condition pattern from one row per city, hour, condition and description."""
    hour_total = F.sum("n").over(Window.partitionBy(CITY, "hora"))
    d = F.col("weather_description")
    modal_order = F.struct(-F.col("n"), d.isNull(), d)
    return (counts.withColumn("_hour_total", hour_total)
            .filter(F.col("weather_main").isNotNull())
            .groupBy(CITY, "hora", "weather_main")
            .agg(F.sum("n").alias("ocorrencias"),
                 F.first("_hour_total").alias("_hour_total"),
                 F.min_by(d, modal_order).alias("weather_description"))
            .select(CITY, "hora", F.lit(None).cast("int").alias("weather_id"), "weather_main",
                    "weather_description", F.col("ocorrencias").cast("int").alias("ocorrencias"),
                    round2(F.col("ocorrencias") * 100.0 / F.col("_hour_total")).alias("percentual")))


def condition_pattern(history: DataFrame) -> DataFrame:
    """Per city, hour of day and condition over all history: count, share of the
    hour (null conditions count in the hour's total) and the modal description."""
    return pattern_of_counts(condition_counts(history))


def feels_like_gap(history: DataFrame) -> DataFrame:
    """Per city and day: mean and largest |temperature - felt temperature|, with the
    hour and description of the row holding the (unrounded) largest gap."""
    gap = F.abs(F.col("temperatura") - F.col("feels_like"))
    peak = F.min_by(F.struct(hour_of(TS).alias("h"), F.col("weather_description").alias("d")),
                    hottest_first(gap))
    daily = (observations(history)
             .groupBy(CITY, day_of(TS).alias("data"))
             .agg(F.avg(gap).alias("diff_media"), F.max(gap).alias("diff_max"),
                  peak.alias("_peak")))
    return (rounded(daily, "diff_media", "diff_max")
            .select(CITY, "data", "diff_media", "diff_max",
                    F.col("_peak.h").alias("hora_maior_divergencia"),
                    F.col("_peak.d").alias("condicao_maior_divergencia")))


def city_day_profile(history: DataFrame) -> DataFrame:
    """One dashboard row per city and day: temperature, range and felt-gap summaries,
    computed in one aggregate rather than by joining the three tables."""
    t = F.col("temperatura")
    hour = hour_of(TS)
    gap = F.abs(t - F.col("feels_like"))
    daily = (observations(history)
             .groupBy(CITY, day_of(TS).alias("data"))
             .agg(F.avg(t).alias("temp_media"),
                  (F.max(t) - F.min(t)).alias("amplitude"),
                  F.min_by(hour, hottest_first(t)).alias("hora_mais_quente"),
                  F.min_by(hour, coldest_first(t)).alias("hora_mais_fria"),
                  F.avg(gap).alias("diff_media")))
    return rounded(daily, "temp_media", "diff_media")


def place_zones(locations: DataFrame) -> DataFrame:
    """Zone name per provider city id: that of the lowest location_id."""
    return (locations.filter(F.col("city_id").isNotNull())
            .groupBy("city_id")
            .agg(F.min_by("timezone_name", F.col("location_id")).alias("_zone")))


def thermal_amplitude_local(history: DataFrame, locations: DataFrame) -> DataFrame:
    """Thermal amplitude with days and hours in each place's own zone (UTC if unknown)."""
    zoned = (history.join(place_zones(locations), "city_id", "left")
             .withColumn("_zone", F.coalesce(F.col("_zone"), F.lit(UTC))))
    return thermal_amplitude(zoned, F.col("_zone"))


# Jobs over a data folder holding the tables as ``<name>.parquet``.

def run_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_temperature(tables.history(spark, data_dir))


def run_daily_temperature_local(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_temperature(tables.history(spark, data_dir), "America/Sao_Paulo")


def run_thermal_amplitude(spark: SparkSession, data_dir: str) -> DataFrame:
    return thermal_amplitude(tables.history(spark, data_dir))


def run_thermal_amplitude_local(spark: SparkSession, data_dir: str) -> DataFrame:
    return thermal_amplitude_local(tables.history(spark, data_dir),
                                   tables.locations(spark, data_dir))


def run_pressure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return pressure_trend(tables.history(spark, data_dir))


def run_condition_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return condition_pattern(tables.history(spark, data_dir))


def run_feels_like_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return feels_like_gap(tables.history(spark, data_dir))


def run_city_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_day_profile(tables.history(spark, data_dir))


# Expected-result SQL (DuckDB dialect) stating what each summary returns, used by the
# tests as an independent formulation: top-1 picks by ROW_NUMBER, not min_by.

R2_SQL = "round(cast(printf('%.14e', {x}) as decimal(38,18)), 2)::double"
UTC_DAY_SQL = "cast(timezone('UTC', coletado_em) as date)"
UTC_HOUR_SQL = "cast(hour(timezone('UTC', coletado_em)) as integer)"

DAILY_TEMPERATURE_SQL = f"""
SELECT city_nome, {UTC_DAY_SQL} AS data,
       {R2_SQL.format(x='avg(temperatura)')} AS temp_media,
       max(temperatura) AS temp_max, min(temperatura) AS temp_min
FROM weather_history
WHERE city_nome IS NOT NULL AND coletado_em IS NOT NULL
GROUP BY 1, 2
"""

DAILY_TEMPERATURE_LOCAL_SQL = f"""
SELECT city_nome, cast(timezone('America/Sao_Paulo', coletado_em) as date) AS data,
       {R2_SQL.format(x='avg(temperatura)')} AS temp_media,
       max(temperatura) AS temp_max, min(temperatura) AS temp_min
FROM weather_history
WHERE city_nome IS NOT NULL AND coletado_em IS NOT NULL
GROUP BY 1, 2
"""

PRESSURE_TREND_SQL = """
WITH o AS (
  SELECT id, city_nome, coletado_em, pressure, weather_description,
         pressure - lag(pressure) OVER (PARTITION BY city_nome ORDER BY coletado_em, id) AS variacao
  FROM weather_history WHERE city_nome IS NOT NULL AND coletado_em IS NOT NULL),
k AS (
  SELECT *, row_number() OVER (PARTITION BY city_nome, coletado_em ORDER BY id) AS rn FROM o)
SELECT city_nome, coletado_em, pressure, cast(variacao AS integer) AS variacao,
       CASE WHEN variacao < -2 THEN 'alerta: pressão caindo'
            WHEN variacao > 2 THEN 'melhora: pressão subindo'
            ELSE 'estável' END AS tendencia,
       weather_description
FROM k WHERE rn = 1
"""
