"""Maintained tables: creation, full refresh of the summaries, keyed merges,
the date-partitioned history and incremental recomputation of touched days.

Every write goes through :class:`skyledger.sources.warehouse.Warehouse`, whose
``replace`` checkpoints its input first, so a table is never overwritten by a
plan that still reads it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.json import field, epoch_field
from skyledger.functions.time import day_of
from skyledger.operators.merge import upsert
from skyledger.operators.ids import assign_ids
from skyledger.plans import bronze, gold
from skyledger.session import checkpointed, scratch_dir
from skyledger.sources import tables
from skyledger.sources.warehouse import Warehouse

HISTORY = "weather_history"
DAILY_STORE = "daily_temperature_store"
DAY_COUNTS = "condition_day_counts"
PARTITION = "obs_date"

# Refresh order of the summary tables and how each is merged.
GOLD_ORDER = [
    ("gold_temperatura_diaria", gold.daily_temperature, "upsert"),
    ("gold_amplitude_termica", gold.thermal_amplitude, "upsert"),
    ("gold_pressao_tendencia", gold.pressure_trend, "insert_if_absent"),
    ("gold_padrao_climatico", gold.condition_pattern, "upsert"),
    ("gold_sensacao_termica", gold.feels_like_gap, "upsert"),
]


def ensure_tables(warehouse: Warehouse) -> DataFrame:
    """Create the history and the five summary tables if absent."""
    spark = warehouse.spark
    rows = [(HISTORY, warehouse.create_if_absent(HISTORY, bronze.STORED_HISTORY, [PARTITION, bronze.BATCH]),
             len(schemas.HISTORY.fields), warehouse.path(HISTORY))]
    for name, (schema, _keys) in schemas.GOLD_TABLES.items():
        rows.append((name, warehouse.create_if_absent(name, schema), len(schema.fields),
                     warehouse.path(name)))
    return spark.createDataFrame(rows, "table_name string, created boolean, columns int, location string")


def merge_summary(warehouse: Warehouse, name: str, source: DataFrame, how: str) -> None:
    """Merge ``source`` into the summary table ``name``, creating it if missing."""
    schema, keys = schemas.GOLD_TABLES[name]
    source = source.select(*[c for c in schema.fieldNames() if c != "id"])
    if not warehouse.exists(name):
        warehouse.replace(assign_ids(source, keys, 0).select(*schema.fieldNames()), name)
        return
    target = warehouse.read(name, schema)
    if how == "upsert":
        # Every summary is a group-by on its key, so the source cannot repeat one.
        merged = upsert(target, source, keys, source_is_grouped=True)
    else:
        fresh = source.join(target.select(*keys), keys, "left_anti")
        start = target.agg(F.max("id")).first()[0] or 0
        # Stored rows never change, so the new ones are appended as files of their own.
        warehouse.append(assign_ids(fresh, keys, start).select(*schema.fieldNames()), name)
        return
    warehouse.replace(merged.select(*schema.fieldNames()), name)


def gold_refresh(history: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge each summary in a fixed order, creating missing tables on the way.

    Each merge reads only the columns it needs.
    Stored pressure-trend rows are never changed; a second refresh changes nothing.
    """
    for name, transform, how in GOLD_ORDER:
        merge_summary(warehouse, name, transform(history), how)
    counts = [(name, warehouse.read(name).count()) for name, _, _ in GOLD_ORDER]
    return warehouse.spark.createDataFrame(counts, "table_name string, row_count bigint")


def import_table(warehouse: Warehouse, df: DataFrame, name: str) -> None:
    """Copy a table into the warehouse (for example a stored summary to maintain)."""
    warehouse.replace(df, name)


def upsert_daily_summary(history: DataFrame, warehouse: Warehouse, name: str = DAILY_STORE) -> DataFrame:
    """Merge the daily temperature summary of ``history`` into a stored table:
    new keys inserted, existing keys overwritten (nulls included), nothing deleted.
    A source repeating a key raises before the table is touched."""
    target = warehouse.read(name, schemas.DAILY_STORE)
    merged = upsert(target, gold.daily_temperature(history), ["city_nome", "data"])
    warehouse.replace(merged.select(*schemas.DAILY_STORE.fieldNames()), name)
    return warehouse.read(name, schemas.DAILY_STORE)


def write_history_by_date(history: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the history partitioned by UTC observation date; of what this job wrote
    before, only the dates present in ``history`` are replaced, and rows loaded from
    responses stay. Returns rows per date, read back."""
    bronze.store_history(warehouse, history, "stored")
    return (bronze.stored_history(warehouse).groupBy(PARTITION).agg(F.count(F.lit(1)).alias("rows"))
            .select(PARTITION, "rows"))


def new_observations(raw: DataFrame) -> DataFrame:
    """Accepted raw records as (response_id, city, time, temperature, condition) rows."""
    v = F.col("_v")
    return bronze.accepted(
        raw, field(v, "$.name", "string").alias("city_nome"),
        epoch_field(v, "$.dt").alias("coletado_em"),
        field(v, "$.main.temp", "double").alias("temperatura"),
        field(v, "$.weather[0].main", "string").alias("weather_main"),
        field(v, "$.weather[0].description", "string").alias("weather_description"))


def touched_days(new_rows: DataFrame) -> DataFrame:
    return (gold.observations(new_rows)
            .select("city_nome", day_of("coletado_em").alias("data")).distinct())


def recompute_touched_days(warehouse: Warehouse, new_rows: DataFrame,
                           name: str = HISTORY, stored_includes_new: bool = False) -> DataFrame:
    """Daily temperature summary for the city-days touched by ``new_rows``, over the
    stored (date-partitioned) history plus the new rows.

    Only partitions of touched dates are read: the date list (bounded by the
    time span) is collected and pushed into the scan as a partition filter.
    With ``stored_includes_new`` the new rows are already in the stored history
    and only mark which days to recompute.
    """
    keys = checkpointed(touched_days(new_rows))
    dates = [r[0] for r in keys.select("data").distinct().collect()]
    stored = (warehouse.read(name).filter(F.col(PARTITION).isin(dates))
              .select("id", "city_nome", "coletado_em", "temperatura"))
    fresh = new_rows.select(F.lit(None).cast("bigint").alias("id"), "city_nome", "coletado_em",
                            "temperatura")
    rows = stored if stored_includes_new else stored.unionByName(fresh)
    summary = gold.daily_temperature(rows)
    return summary.join(keys, ["city_nome", "data"], "left_semi")


def store_day_counts(warehouse: Warehouse, dates: list) -> None:
    """Count the conditions of the given dates anew in the table of daily counts, reading
    no other dates; of all stored dates if there is no such table yet."""
    stored = warehouse.read(HISTORY, bronze.STORED_HISTORY)
    if warehouse.exists(DAY_COUNTS):
        stored = stored.where(F.col(PARTITION).isin(dates))
    warehouse.replace(gold.condition_counts(stored, F.col(PARTITION)), DAY_COUNTS, [PARTITION])


def pattern_of_stored_counts(warehouse: Warehouse, cities: DataFrame) -> DataFrame:
    """The all-time condition pattern of ``cities`` (column city_nome), from the daily
    counts alone."""
    keys = ["city_nome", "hora", "weather_main", "weather_description"]
    counts = warehouse.read(DAY_COUNTS).join(cities, "city_nome", "left_semi")
    return gold.pattern_of_counts(counts.groupBy(*keys).agg(F.sum("n").alias("n")))


def update_summaries(warehouse: Warehouse, new_rows: DataFrame) -> None:
    """Bring the five summary tables up to date with ``new_rows``, which the stored
    history already holds. Doing so twice changes nothing more.

    Day summaries are computed anew for the city-days that have new rows, from the
    partitions of those dates; condition patterns, which cover all time, for the cities
    that have any, from stored daily counts. Pressure changes are added for unseen instants only: stored ones
    stay. They need the rows since the first touched date and each city's last one before.
    """
    days = checkpointed(touched_days(new_rows))
    dates = sorted(r[0] for r in days.select("data").distinct().collect())
    if not dates:
        return
    stored, day = warehouse.read(HISTORY, bronze.STORED_HISTORY), F.col(PARTITION)
    # Three summaries read these rows, and the pressure changes read theirs twice.
    of_days = checkpointed(stored.where(day.isin(dates)).join(
        days.withColumnRenamed("data", PARTITION), ["city_nome", PARTITION], "left_semi").select(
        "id", "city_nome", "coletado_em", "temperatura", "feels_like", "weather_description"))
    of_cities = stored.join(days.select("city_nome").distinct(), "city_nome", "left_semi")
    trend = ["id", "coletado_em", "pressure", "weather_description"]
    last = (of_cities.where(day < dates[0]).groupBy("city_nome")
            .agg(F.max_by(F.struct(*trend), F.struct("coletado_em", "id")).alias("r")).select("city_nome", "r.*"))
    recent = checkpointed(of_cities.where(day.between(dates[0], dates[-1])).select("city_nome", *trend).unionByName(last))
    store_day_counts(warehouse, dates)
    pattern = pattern_of_stored_counts(warehouse, days.select("city_nome").distinct())
    for name, transform, how in GOLD_ORDER:
        summary = pattern if name == "gold_padrao_climatico" else transform(
            recent if name == "gold_pressao_tendencia" else of_days)
        merge_summary(warehouse, name, summary, how)


def summary_slots(warehouse: Warehouse) -> DataFrame:
    """The main figure of every row of the five summary tables in one layout."""
    date, none = F.col("data").cast("string"), F.lit(None)
    slots = {
        "gold_temperatura_diaria": (date, F.col("temp_media"), none),
        "gold_amplitude_termica": (date, F.col("amplitude"), none),
        "gold_sensacao_termica": (date, F.col("diff_max"), none),
        "gold_padrao_climatico": (F.concat_ws(" ", "hora", "weather_main"), F.col("ocorrencias"), none),
        "gold_pressao_tendencia": (F.unix_micros("coletado_em").cast("string"), none, F.col("variacao")),
    }
    parts = [warehouse.read(name, schemas.GOLD_TABLES[name][0]).select(
        F.lit(name).alias("table_name"), "city_nome", slot.alias("slot"), value.cast("double").alias("value"),
        change.cast("int").alias("variacao")) for name, (slot, value, change) in slots.items()]
    return reduce(DataFrame.union, parts)


def refresh_condition_pattern(history: DataFrame, new_rows: DataFrame,
                              warehouse: Warehouse) -> DataFrame:
    """Rebuild the hour-of-day condition pattern over the history plus new rows
    and replace the stored table whole (its size is bounded by cities x 24 x
    conditions). A rerun writes the same table."""
    cols = ["id", "city_nome", "coletado_em", "weather_main", "weather_description"]
    fresh = new_rows.select(F.lit(None).cast("bigint").alias("id"), *cols[1:])
    pattern = gold.condition_pattern(history.select(*cols).unionByName(fresh))
    schema, keys = schemas.GOLD_TABLES["gold_padrao_climatico"]
    stored = assign_ids(pattern, keys, 0).select(*schema.fieldNames())
    warehouse.replace(stored, "gold_padrao_climatico")
    return warehouse.read("gold_padrao_climatico").drop("id", "weather_id")


# Jobs over a data folder, each with a fresh warehouse under the checkpoint root.

def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_dir(spark, "warehouse"))


def run_ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create all tables in a new warehouse, fill the history from the data folder
    and list the tables with the rows they hold."""
    warehouse = _warehouse(spark)
    created = ensure_tables(warehouse)
    bronze.store_history(warehouse, tables.history(spark, data_dir), "stored")
    stored = bronze.stored_history(warehouse).count()
    return created.withColumn("rows", F.when(F.col("table_name") == HISTORY, F.lit(stored)).otherwise(0))


def run_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_refresh(tables.history(spark, data_dir), _warehouse(spark))


def run_daily_temperature_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = _warehouse(spark)
    import_table(warehouse, tables.daily_store(spark, data_dir), DAILY_STORE)
    return upsert_daily_summary(tables.history(spark, data_dir), warehouse)


def run_partitioned_history_write(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_history_by_date(tables.history(spark, data_dir), _warehouse(spark))


def run_touched_days_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the history by date, recompute the touched days from the raw
    responses, and merge them into a copy of the stored daily summary."""
    warehouse = _warehouse(spark)
    write_history_by_date(tables.history(spark, data_dir), warehouse)
    import_table(warehouse, tables.daily_store(spark, data_dir), DAILY_STORE)
    new_rows = checkpointed(new_observations(tables.raw_responses(spark, data_dir)))
    recomputed = checkpointed(recompute_touched_days(warehouse, new_rows))
    target = warehouse.read(DAILY_STORE, schemas.DAILY_STORE)
    warehouse.replace(upsert(target, recomputed, ["city_nome", "data"])
                      .select(*schemas.DAILY_STORE.fieldNames()), DAILY_STORE)
    return recomputed


def run_condition_pattern_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    new_rows = new_observations(tables.raw_responses(spark, data_dir))
    return refresh_condition_pattern(tables.history(spark, data_dir), new_rows, _warehouse(spark))


# Expected-result SQL (DuckDB dialect).

PARTITIONED_HISTORY_WRITE_SQL = """
SELECT cast(timezone('UTC', coletado_em) AS date) AS obs_date, count(*) AS rows
FROM weather_history GROUP BY 1
"""

GOLD_REFRESH_SQL = """
WITH o AS (SELECT * FROM weather_history WHERE city_nome IS NOT NULL AND coletado_em IS NOT NULL)
SELECT 'gold_temperatura_diaria' AS table_name,
       (SELECT count(*) FROM (SELECT DISTINCT city_nome, cast(timezone('UTC', coletado_em) AS date) FROM o)) AS row_count
UNION ALL SELECT 'gold_amplitude_termica',
       (SELECT count(*) FROM (SELECT DISTINCT city_nome, cast(timezone('UTC', coletado_em) AS date) FROM o))
UNION ALL SELECT 'gold_pressao_tendencia', (SELECT count(*) FROM (SELECT DISTINCT city_nome, coletado_em FROM o))
UNION ALL SELECT 'gold_padrao_climatico',
       (SELECT count(*) FROM (SELECT DISTINCT city_nome, hour(timezone('UTC', coletado_em)), weather_main
                              FROM o WHERE weather_main IS NOT NULL))
UNION ALL SELECT 'gold_sensacao_termica',
       (SELECT count(*) FROM (SELECT DISTINCT city_nome, cast(timezone('UTC', coletado_em) AS date) FROM o))
"""

_NEW_ROWS_SQL = bronze._OUTCOME_SQL + """
, n AS (
  SELECT json_extract_string(body, '$.name') AS city_nome,
         to_timestamp(TRY_CAST(json_extract_string(body, '$.dt') AS bigint)) AS coletado_em,
         TRY_CAST(json_extract_string(body, '$.main.temp') AS double) AS temperatura,
         json_extract_string(body, '$.weather[0].main') AS weather_main,
         json_extract_string(body, '$.weather[0].description') AS weather_description
  FROM c WHERE outcome = 'accepted')
"""

TOUCHED_DAYS_RECOMPUTE_SQL = _NEW_ROWS_SQL + """
, k AS (SELECT DISTINCT city_nome, cast(timezone('UTC', coletado_em) AS date) AS data
        FROM n WHERE city_nome IS NOT NULL AND coletado_em IS NOT NULL),
u AS (SELECT city_nome, coletado_em, temperatura FROM weather_history
      UNION ALL SELECT city_nome, coletado_em, temperatura FROM n),
s AS (SELECT city_nome, cast(timezone('UTC', coletado_em) AS date) AS data,
             round(cast(printf('%.14e', avg(temperatura)) AS decimal(38,18)), 2)::double AS temp_media,
             max(temperatura) AS temp_max, min(temperatura) AS temp_min
      FROM u WHERE city_nome IS NOT NULL AND coletado_em IS NOT NULL GROUP BY 1, 2)
SELECT s.* FROM s SEMI JOIN k USING (city_nome, data)
"""


def append_pressure_trend(history: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add trend rows of ``history`` whose (city, time) the stored table lacks; rows
    already stored are never changed, even where late data would alter them."""
    merge_summary(warehouse, "gold_pressao_tendencia", gold.pressure_trend(history),
                  "insert_if_absent")
    return warehouse.read("gold_pressao_tendencia").drop("id")
