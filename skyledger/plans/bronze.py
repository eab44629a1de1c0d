"""Raw responses (bronze): validation, quarantine, flattening into observation rows
(silver) and analytics over the raw payloads.

Each raw record is parsed once per use; rows that only repeat a delivery (same
response_id) are removed after projecting to the few columns a job needs, so
full bodies are never shuffled for de-duplication unless a job needs the body.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger import schemas
from skyledger.functions.json import (as_array, as_object, field, mapped_fields, outcome,
                                      parse_body, reject_reason, silver_columns)
from skyledger.functions.numeric import rounded
from skyledger.functions.text import place_key
from skyledger.functions.time import day_of
from skyledger.operators.ids import assign_ids, max_id
from skyledger.operators.parallel import spread
from skyledger.session import checkpointed, scratch_dir
from skyledger.sources import tables
from skyledger.sources.warehouse import Warehouse

LATE_SECONDS = 3600


def classified(raw: DataFrame) -> DataFrame:
    """Raw rows with the parsed body ``_v``, its ``_fields`` that the history maps, and
    ``reason`` (null when accepted)."""
    v = parse_body("body")
    return (spread(raw).withColumn("_v", v).withColumn("_fields", mapped_fields(F.col("_v")))
            .withColumn("reason", reject_reason("status", "body", F.col("_v"))))


def _deduplicated(raw: DataFrame, *cols) -> DataFrame:
    """One row per response_id with ``reason`` and ``cols`` (expressions over the
    parsed body ``_v`` and raw columns). Filtering on ``reason`` happens after the
    de-duplication, so the body is parsed exactly once, in parallel, instead of
    once more for a filter pushed down to the scan."""
    return (classified(raw).select("response_id", "reason", *cols)
            .dropDuplicates(["response_id"]))


def accepted(raw: DataFrame, *cols) -> DataFrame:
    """Accepted records, one per response_id, projected to ``cols`` (expressions
    over the parsed body ``_v`` and the raw columns)."""
    return _deduplicated(raw, *cols).filter(F.col("reason").isNull()).drop("reason")


def response_rejects(raw: DataFrame) -> DataFrame:
    """Every response that cannot become an observation, with its first reason."""
    return (_deduplicated(raw, "location", "status", "fetched_at")
            .filter(F.col("reason").isNotNull())
            .select("response_id", "location", "status", "fetched_at", "reason"))


def silver_rows(raw: DataFrame) -> DataFrame:
    """Accepted records flattened to the 32 history columns (id still null),
    keyed by response_id."""
    return accepted(raw, *silver_columns(F.col("_v"), fields=F.col("_fields")))


def check_history_columns(df: DataFrame) -> DataFrame:
    """Cast to the history schema; fail on a column the history does not know
    (``DataFrame.to`` alone would drop it silently)."""
    unknown = [c for c in df.columns if c not in schemas.HISTORY_COLUMNS]
    if unknown:
        raise ValueError(f"columns unknown to the history table: {unknown}")
    return df.to(schemas.HISTORY)


def with_new_ids(rows: DataFrame, start_after: int, checkpointed_input: bool = False) -> DataFrame:
    """Give rows keyed by response_id history ids above ``start_after``."""
    return assign_ids(rows.drop("id"), ["response_id"], start_after, checkpointed_input=checkpointed_input)


def surrogate_ids(raw: DataFrame, history: DataFrame) -> DataFrame:
    """New history id per accepted response_id, above every stored id; the same
    input always yields the same pairs."""
    keys = accepted(raw)
    return with_new_ids(keys, max_id(history)).select("response_id", "id")


REJECTS = "response_rejects"
HISTORY = "weather_history"
DAY = "obs_date"
BATCH = "load_batch"
#: The history as stored: its columns, the response that a row came from, and the
#: partitions by UTC observation date and load.
STORED_HISTORY = T.StructType([*schemas.HISTORY.fields, T.StructField("response_id", T.LongType()),
                               T.StructField(DAY, T.DateType()), T.StructField(BATCH, T.StringType())])
LAST_IDS = "history_last_ids"
LAST_IDS_SCHEMA = T.StructType([T.StructField(BATCH, T.StringType()), T.StructField("last_id", T.LongType())])


def stored_history(warehouse: Warehouse) -> DataFrame:
    """The history table with its response ids and partitions, empty if there is none."""
    return warehouse.read(HISTORY, STORED_HISTORY)


def _note_last_id(warehouse: Warehouse, load: str, last: int) -> None:
    warehouse.append(warehouse.spark.createDataFrame([(load, last)], LAST_IDS_SCHEMA).coalesce(1), LAST_IDS)


def _start_notes(warehouse: Warehouse) -> None:
    """Search a history that has no notes of its last ids yet, once."""
    if not warehouse.exists(LAST_IDS):
        _note_last_id(warehouse, "before", max_id(stored_history(warehouse)))


def last_stored_id(warehouse: Warehouse, load: str) -> int:
    """Largest history id that loads other than ``load`` have used, from one noted row
    per load."""
    _start_notes(warehouse)
    return max_id(warehouse.read(LAST_IDS, LAST_IDS_SCHEMA).filter(F.col(BATCH) != f"load-{load}"), "last_id")


def store_history(warehouse: Warehouse, rows: DataFrame, load: str, checkpointed_input: bool = False,
                  last_id: int | None = None) -> None:
    """Write observation rows as (a part of) the load named ``load``. Of that load,
    the dates in ``rows`` are replaced; rows of other loads stay. ``last_id`` is the
    largest id in ``rows``, looked up if not given."""
    if "response_id" not in rows.columns:
        rows = rows.withColumn("response_id", F.lit(None).cast("bigint"))
    _start_notes(warehouse)
    # Noted before the rows are written: a load that stops in between leaves a gap, never
    # an id used twice.
    _note_last_id(warehouse, f"load-{load}", max_id(rows) if last_id is None else last_id)
    warehouse.replace(rows.withColumn(DAY, day_of("coletado_em")).withColumn(BATCH, F.lit(f"load-{load}")),
                      HISTORY, [DAY, BATCH], checkpointed_input)


def load_batch(raw: DataFrame, history: DataFrame | None, warehouse: Warehouse,
               load: str | None = None) -> DataFrame:
    """Load raw responses into the warehouse history; return the new rows.

    Rejects go to the ``response_rejects`` side table. Accepted records whose
    response no other load has brought get ids above every stored id and every id of
    ``history``, observations kept elsewhere (None if there are none). Each call is a
    load of its own unless ``load`` names it: a named load that runs again, as after
    a stop, replaces what it wrote. Either way every response is stored once.

    A response that comes again has the same body, hence the same observation time.
    Earlier copies are therefore sought only among the observation dates of this batch, so
    a small load reads little of a long history.
    """
    load = load or uuid.uuid4().hex
    earlier = stored_history(warehouse).filter(F.col(BATCH) != f"load-{load}")
    # One parse per record: reason, reject columns and the history columns
    # together, de-duplicated and checkpointed, then split.
    parsed = checkpointed(_deduplicated(raw, "location", "status", "fetched_at",
                                        *silver_columns(F.col("_v"), fields=F.col("_fields"))))
    ok = F.col("reason").isNull()
    batch = parsed.agg(F.collect_set(F.when(ok, day_of("coletado_em"))).alias("days"),
                       F.count_if(ok).alias("accepted")).first()
    rejects = (parsed.filter(F.col("reason").isNotNull())
               .select("response_id", "location", "status", "fetched_at", "reason")
               .withColumn(BATCH, F.lit(f"load-{load}")))
    if warehouse.exists(REJECTS):
        older = warehouse.read(REJECTS, rejects.schema).filter(F.col(BATCH) != f"load-{load}")
        rejects = rejects.join(older.select("response_id"), "response_id", "left_anti")
    warehouse.replace(rejects, REJECTS, [BATCH])

    observed = parsed.filter(F.col("reason").isNull()).select("response_id", *schemas.HISTORY_COLUMNS)
    last = max(last_stored_id(warehouse, load), 0 if history is None else max_id(history))
    same_days = earlier.where(F.col(DAY).isin(batch.days) | F.col(DAY).isNull())
    fresh = (with_new_ids(observed, last, checkpointed_input=True)
             .join(same_days.select("response_id"), "response_id", "left_anti"))
    # No partition that is replaced here is read: ``earlier`` leaves out this load's.
    store_history(warehouse, fresh.select("response_id", *schemas.HISTORY_COLUMNS), load, checkpointed_input=True,
                  last_id=last + batch.accepted)
    return check_history_columns(fresh.drop("response_id"))


def rejects_by_location(raw: DataFrame) -> DataFrame:
    rej = response_rejects(raw)
    statuses = F.array_join(F.transform(F.array_sort(F.collect_set("status")),
                                        lambda s: s.cast("string")), ",")
    return (rej.groupBy("location", "reason")
            .agg(F.count(F.lit(1)).alias("rejects"), statuses.alias("statuses"),
                 F.max("fetched_at").alias("last_at")))


def _unknown_key_paths(v):
    top = F.map_keys(as_object(v))
    known_top = F.array(*[F.lit(k) for k in schemas.KNOWN_TOP_KEYS])
    paths = F.filter(top, lambda k: ~F.array_contains(known_top, k))
    for parent, children in schemas.KNOWN_CHILD_KEYS.items():
        keys = F.coalesce(F.map_keys(as_object(F.try_variant_get(v, f"$.{parent}", "variant"))),
                          F.array().cast("array<string>"))
        known = F.array(*[F.lit(k) for k in children])
        extra = F.transform(F.filter(keys, lambda k: ~F.array_contains(known, k)),
                            lambda k: F.concat(F.lit(parent + "."), k))
        paths = F.concat(paths, extra)
    return F.array_distinct(paths)


def schema_drift_keys(raw: DataFrame) -> DataFrame:
    """Keys in accepted payloads that the observation schema does not map."""
    acc = accepted(raw, "fetched_at", _unknown_key_paths(F.col("_v")).alias("_paths"))
    return (acc.select("response_id", "fetched_at", F.explode("_paths").alias("key_path"))
            .groupBy("key_path")
            .agg(F.count(F.lit(1)).alias("payloads"), F.min("fetched_at").alias("first_seen")))


def _kind(value):
    t = F.schema_of_variant(value)
    return (F.when(F.is_variant_null(value), F.lit("null"))
            .when(as_object(value).isNotNull(), F.lit("object"))
            .when(as_array(value).isNotNull(), F.lit("array"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t == "STRING", F.lit("string"))
            .otherwise(F.lit("number")))


def payload_profile(raw: DataFrame) -> DataFrame:
    """Per dotted field path of accepted payloads: payloads holding a non-null value
    there, the JSON kinds seen, and the accepted payload count.

    Objects are entered level by level until none remains (one small check per
    nesting level); arrays are not entered.
    """
    acc = checkpointed(accepted(raw, F.col("_v")))
    total = acc.count()
    level = acc.select("response_id", F.explode(as_object(F.col("_v"))).alias("path", "value"))
    levels = []
    while True:
        level = checkpointed(level.withColumn("kind", _kind(F.col("value"))))
        levels.append(level.select("response_id", "path", "kind"))
        nested = level.filter(F.col("kind") == "object")
        if not nested.take(1):
            break
        level = nested.select("response_id", "path",
                              F.explode(as_object(F.col("value"))).alias("child", "value")).select(
            "response_id", F.concat("path", F.lit("."), "child").alias("path"), "value")
    every = levels[0]
    for extra in levels[1:]:
        every = every.unionByName(extra)
    kinds = F.array_join(F.array_sort(F.collect_set("kind")), ",")
    return (every.groupBy("path")
            .agg(F.count_if(F.col("kind") != "null").alias("payloads"), kinds.alias("json_types"))
            .withColumn("total", F.lit(total).cast("bigint")))


def late_arrivals(raw: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    dt = field(F.col("_v"), "$.dt", "bigint")
    acc = accepted(raw, "location", "fetched_at", dt.alias("dt")).filter(F.col("dt").isNotNull())
    delay = F.unix_seconds("fetched_at") - F.col("dt")
    return (acc.withColumn("_delay", delay)
            .groupBy("location", day_of(F.timestamp_seconds("dt")).alias("obs_date"))
            .agg(F.count(F.lit(1)).alias("accepted"),
                 F.count_if(F.col("_delay") > late_seconds).alias("late"),
                 F.max("_delay").alias("max_delay_s")))


def raw_observation_dedup(raw: DataFrame) -> DataFrame:
    v = F.col("_v")
    acc = (accepted(raw, "fetched_at", field(v, "$.id", "int").alias("city_id"),
                    field(v, "$.dt", "bigint").alias("dt"))
           .filter(F.col("city_id").isNotNull() & F.col("dt").isNotNull()))
    return (acc.groupBy("city_id", F.timestamp_seconds("dt").alias("observed_at"))
            .agg(F.min("response_id").alias("kept_response_id"),
                 F.count(F.lit(1)).alias("copies"),
                 F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch")))


def place_index(locations: DataFrame) -> DataFrame:
    """Matching key of each registered place query -> lowest location_id."""
    return (locations.groupBy(place_key(F.col("query")).alias("_key"))
            .agg(F.min("location_id").alias("location_id")))


PLACE_FACTS = {"country": ("$.sys.country", "string"), "latitude": ("$.coord.lat", "double"),
               "longitude": ("$.coord.lon", "double"), "utc_offset_s": ("$.timezone", "int")}


def refreshed_places(locations: DataFrame, raw: DataFrame) -> DataFrame:
    """The list of places with country, coordinates and UTC offset as their newest
    accepted responses give them; what a response lacks stays as stored.

    ``last_observed`` is the newest observation time, ``changed`` tells whether any of
    the four values differs from the stored one. A second refresh finds nothing changed.
    """
    v = F.col("_v")
    facts = [field(v, path, kind).alias(f"_{name}") for name, (path, kind) in PLACE_FACTS.items()]
    seen = accepted(raw, field(v, "$.id", "int").alias("city_id"), field(v, "$.dt", "bigint").alias("_dt"), *facts)
    newest = (seen.where("city_id IS NOT NULL AND _dt IS NOT NULL").groupBy("city_id")
              .agg(F.max_by(F.struct("_dt", *[f"_{name}" for name in PLACE_FACTS]), F.struct("_dt", "response_id")).alias("_new"))
              .select("city_id", "_new.*"))
    changed = F.lit(False)
    for name in PLACE_FACTS:
        changed = changed | F.coalesce(~F.col(f"_{name}").eqNullSafe(F.col(name)) & F.col(f"_{name}").isNotNull(), F.lit(False))
    columns = [F.coalesce(f"_{c}", c).alias(c) if c in PLACE_FACTS else F.col(c) for c in locations.columns]
    return locations.join(newest, "city_id", "left").select(
        *columns, F.timestamp_seconds("_dt").alias("last_observed"), changed.alias("changed"))


def location_match(raw: DataFrame, locations: DataFrame) -> DataFrame:
    per_text = (raw.select("response_id", "location").dropDuplicates(["response_id"])
                .groupBy("location").agg(F.count(F.lit(1)).alias("responses")))
    return (per_text.withColumn("_key", place_key(F.col("location")))
            .join(place_index(locations), "_key", "left")
            .select("location", "location_id", "responses"))


def fetch_success_rate(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Fetches and successes per registered place; locations are pre-aggregated per
    text before the (small) joins with the place list."""
    per_text = (classified(raw).select("response_id", "location",
                                       F.col("reason").isNull().alias("_ok"))
                .dropDuplicates(["response_id"])
                .groupBy("location")
                .agg(F.count(F.lit(1)).alias("fetches"), F.count_if("_ok").alias("accepted")))
    per_place = (per_text.withColumn("_key", place_key(F.col("location")))
                 .join(place_index(locations), "_key")
                 .groupBy("location_id")
                 .agg(F.sum("fetches").alias("fetches"), F.sum("accepted").alias("accepted")))
    out = (locations.select("location_id", "active").join(per_place, "location_id", "left")
           .select("location_id", "active",
                   F.coalesce("fetches", F.lit(0)).cast("bigint").alias("fetches"),
                   F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted")))
    pct = F.when(F.col("fetches") > 0, F.col("accepted") * 100.0 / F.col("fetches"))
    return rounded(out.withColumn("success_pct", pct), "success_pct")


def reject_monitor(raw: DataFrame) -> DataFrame:
    """Distinct responses per hourly run and outcome (a reason or ``accepted``)."""
    c = classified(raw)
    return (c.select("response_id", "run_id", outcome("status", "body", F.col("_v")).alias("outcome"))
            .dropDuplicates(["response_id"])
            .groupBy("run_id", "outcome").agg(F.count(F.lit(1)).alias("responses")))


# Jobs over a data folder.

def run_response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine side table of the folder's raw responses to a fresh
    warehouse and return it as stored; the history is not touched."""
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    warehouse.replace(response_rejects(tables.raw_responses(spark, data_dir)), REJECTS)
    return warehouse.read(REJECTS).select("response_id", "location", "status", "fetched_at", "reason")


def run_rejects_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejects_by_location(tables.raw_responses(spark, data_dir))


def run_schema_drift_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema_drift_keys(tables.raw_responses(spark, data_dir))


def run_payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_profile(tables.raw_responses(spark, data_dir))


def run_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals(tables.raw_responses(spark, data_dir))


def run_raw_observation_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_observation_dedup(tables.raw_responses(spark, data_dir))


def run_location_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_match(tables.raw_responses(spark, data_dir), tables.locations(spark, data_dir))


def run_place_list_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the refreshed list of places and return it as stored."""
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    places = tables.locations(spark, data_dir).select(*schemas.LOCATIONS.fieldNames())
    warehouse.replace(refreshed_places(places, tables.raw_responses(spark, data_dir)), "weather_locations")
    return warehouse.read("weather_locations")


def run_fetch_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_success_rate(tables.raw_responses(spark, data_dir),
                              tables.locations(spark, data_dir))


def run_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return surrogate_ids(tables.raw_responses(spark, data_dir), tables.history(spark, data_dir))


def run_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw responses of the folder into a fresh warehouse; return the
    loaded observation rows as written."""
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    load_batch(tables.raw_responses(spark, data_dir), tables.history(spark, data_dir), warehouse)
    return warehouse.read(HISTORY).select(*schemas.HISTORY_COLUMNS)


def run_silver_load_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the accepted raw observations to the stored history and count its rows."""
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    history = tables.history(spark, data_dir)
    store_history(warehouse, history, "stored")
    load_batch(tables.raw_responses(spark, data_dir), history, warehouse)
    return stored_history(warehouse).agg(F.count("response_id").alias("appended"), F.count(F.lit(1)).alias("total"))


# Expected-result SQL (DuckDB dialect). ``_accepted`` is every distinct response with
# its outcome; payload fields are read with json_extract_string and TRY_CAST.

_OUTCOME_SQL = """
WITH r AS (SELECT DISTINCT ON (response_id) * FROM raw_responses ORDER BY response_id),
c AS (
  SELECT *,
    CASE WHEN status <> 200 THEN 'http_error'
         WHEN regexp_replace(body, '^\\s+|\\s+$', '', 'g') = '' THEN 'empty'
         WHEN NOT json_valid(body) THEN 'malformed'
         WHEN json_type(body) = 'OBJECT' AND len(json_keys(body)) = 0 THEN 'empty'
         WHEN json_type(body) = 'ARRAY' AND json_array_length(body) = 0 THEN 'empty'
         WHEN json_type(body) <> 'OBJECT' THEN 'malformed'
         ELSE 'accepted' END AS outcome
  FROM r)
"""

RESPONSE_REJECTS_SQL = _OUTCOME_SQL + """
SELECT response_id, location, status, fetched_at, outcome AS reason FROM c WHERE outcome <> 'accepted'
"""

REJECTS_BY_LOCATION_SQL = _OUTCOME_SQL + """
SELECT location, outcome AS reason, count(*) AS rejects,
       array_to_string(list_sort(list_distinct(list(status))), ',') AS statuses,
       max(fetched_at) AS last_at
FROM c WHERE outcome <> 'accepted' GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = _OUTCOME_SQL + """
, a AS (SELECT location, fetched_at, TRY_CAST(json_extract_string(body, '$.dt') AS bigint) AS dt
        FROM c WHERE outcome = 'accepted')
SELECT location, cast(to_timestamp(dt) AT TIME ZONE 'UTC' AS date) AS obs_date, count(*) AS accepted,
       count(*) FILTER (WHERE epoch(fetched_at)::bigint - dt > 3600) AS late,
       max(epoch(fetched_at)::bigint - dt) AS max_delay_s
FROM a WHERE dt IS NOT NULL GROUP BY 1, 2
"""

RAW_OBSERVATION_DEDUP_SQL = _OUTCOME_SQL + """
, a AS (SELECT response_id, fetched_at,
               TRY_CAST(json_extract_string(body, '$.id') AS integer) AS city_id,
               TRY_CAST(json_extract_string(body, '$.dt') AS bigint) AS dt
        FROM c WHERE outcome = 'accepted')
SELECT city_id, to_timestamp(dt) AS observed_at, min(response_id) AS kept_response_id,
       count(*) AS copies, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM a WHERE city_id IS NOT NULL AND dt IS NOT NULL GROUP BY 1, 2
"""

LOCATION_MATCH_SQL = """
WITH r AS (SELECT location, count(DISTINCT response_id) AS responses FROM raw_responses GROUP BY 1),
p AS (SELECT lower(regexp_replace(query, '^\\s+|\\s+$', '', 'g')) AS k, min(location_id) AS location_id
      FROM weather_locations GROUP BY 1)
SELECT r.location, p.location_id, r.responses
FROM r LEFT JOIN p ON p.k = lower(regexp_replace(r.location, '^\\s+|\\s+$', '', 'g'))
"""

FETCH_SUCCESS_RATE_SQL = _OUTCOME_SQL + """
, p AS (SELECT lower(regexp_replace(query, '^\\s+|\\s+$', '', 'g')) AS k, min(location_id) AS location_id
        FROM weather_locations GROUP BY 1),
m AS (SELECT p.location_id, count(*) AS fetches, count(*) FILTER (WHERE c.outcome = 'accepted') AS accepted
      FROM c JOIN p ON p.k = lower(regexp_replace(c.location, '^\\s+|\\s+$', '', 'g')) GROUP BY 1)
SELECT l.location_id, l.active, coalesce(m.fetches, 0) AS fetches, coalesce(m.accepted, 0) AS accepted,
       CASE WHEN m.fetches > 0 THEN round(cast(printf('%.14e', m.accepted * 100.0 / m.fetches) AS decimal(38,18)), 2)::double END
         AS success_pct
FROM weather_locations l LEFT JOIN m USING (location_id)
"""

PLACE_LIST_REFRESH_SQL = _OUTCOME_SQL + """
, a AS (SELECT response_id, cast(TRY_CAST(json_extract_string(body, '$.id') AS double) AS integer) AS city_id,
               cast(TRY_CAST(json_extract_string(body, '$.dt') AS double) AS bigint) AS dt,
               json_extract_string(body, '$.sys.country') AS country,
               TRY_CAST(json_extract_string(body, '$.coord.lat') AS double) AS latitude,
               TRY_CAST(json_extract_string(body, '$.coord.lon') AS double) AS longitude,
               TRY_CAST(json_extract_string(body, '$.timezone') AS integer) AS utc_offset_s
        FROM c WHERE outcome = 'accepted'),
n AS (SELECT * FROM a WHERE city_id IS NOT NULL AND dt IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY dt DESC, response_id DESC) = 1)
SELECT l.location_id, l.city_id, l.city_name, coalesce(n.country, l.country) AS country, l.query,
       coalesce(n.latitude, l.latitude) AS latitude, coalesce(n.longitude, l.longitude) AS longitude, l.timezone_name,
       coalesce(n.utc_offset_s, l.utc_offset_s) AS utc_offset_s, l.active, l.added_at, to_timestamp(n.dt) AS last_observed,
       (coalesce(n.country, l.country), coalesce(n.latitude, l.latitude), coalesce(n.longitude, l.longitude),
        coalesce(n.utc_offset_s, l.utc_offset_s)) IS DISTINCT FROM (l.country, l.latitude, l.longitude, l.utc_offset_s) AS changed
FROM weather_locations l LEFT JOIN n USING (city_id)
"""

SCHEMA_DRIFT_KEYS_SQL = _OUTCOME_SQL + """
, a AS (SELECT response_id, fetched_at, body FROM c WHERE outcome = 'accepted'),
top AS (SELECT response_id, fetched_at, unnest(json_keys(body)) AS key_path FROM a),
nested AS (
  SELECT response_id, fetched_at, parent || '.' || unnest(json_keys(body, '$.' || parent)) AS key_path
  FROM a, (VALUES ('coord'), ('main'), ('wind'), ('clouds'), ('sys')) v(parent)
  WHERE json_type(body, '$.' || parent) = 'OBJECT'),
k AS (SELECT * FROM top UNION ALL SELECT * FROM nested)
SELECT key_path, count(DISTINCT response_id) AS payloads, min(fetched_at) AS first_seen
FROM k
WHERE key_path NOT IN ('coord', 'weather', 'base', 'main', 'visibility', 'wind', 'clouds', 'dt', 'sys',
                       'timezone', 'id', 'name', 'cod', 'coord.lon', 'coord.lat', 'main.temp',
                       'main.feels_like', 'main.temp_min', 'main.temp_max', 'main.pressure',
                       'main.humidity', 'main.sea_level', 'main.grnd_level', 'wind.speed',
                       'wind.deg', 'wind.gust', 'clouds.all', 'sys.type', 'sys.id', 'sys.country',
                       'sys.sunrise', 'sys.sunset')
GROUP BY 1
"""

SILVER_LOAD_COUNT_SQL = _OUTCOME_SQL + """
SELECT count(*) AS appended, (SELECT count(*) FROM weather_history) + count(*) AS total
FROM c WHERE outcome = 'accepted'
"""


def run_raw_json_files_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every accepted payload as its own JSON file, then read the folder back
    with the explicit payload schema."""
    from skyledger.sources.files import read_payload_files, write_payload_files

    folder = scratch_dir(spark, "payload_files")
    payloads = accepted(tables.raw_responses(spark, data_dir), "body")
    write_payload_files(payloads, folder)
    return read_payload_files(spark, folder)


def run_parquet_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand the history through a Parquet staging folder and read it back."""
    from skyledger.sources.files import stage_parquet

    return stage_parquet(tables.history(spark, data_dir), scratch_dir(spark, "stage"))


def run_jdbc_history_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append history rows to an embedded relational table (visible only to this
    process, as no database server may run here) and read them back in id ranges."""
    import uuid

    from skyledger.sources.jdbc import append_rows, read_in_ranges

    cols = ["id", "city_nome", "coletado_em", "temperatura", "feels_like", "pressure",
            "weather_main", "weather_description"]
    url = f"jdbc:derby:memory:skyledger_{uuid.uuid4().hex};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    append_rows(tables.history(spark, data_dir).select(*cols), url, "weather_history", props)
    back = read_in_ranges(spark, url, "weather_history", "id", 4, props)
    return back.select(*cols)


RAW_JSON_FILES_READ_SQL = _OUTCOME_SQL + """
SELECT response_id,
       to_timestamp(TRY_CAST(json_extract_string(body, '$.dt') AS bigint)) AS observed_at,
       TRY_CAST(json_extract_string(body, '$.id') AS integer) AS city_id,
       json_extract_string(body, '$.name') AS city_name,
       TRY_CAST(json_extract_string(body, '$.main.temp') AS double) AS temp,
       json_extract_string(body, '$.weather[0].description') AS description,
       cast(coalesce(json_array_length(body, '$.weather'), 0) AS integer) AS n_conditions
FROM c WHERE outcome = 'accepted'
"""

PARQUET_STAGE_SQL = "SELECT * FROM weather_history"

JDBC_HISTORY_ROUNDTRIP_SQL = """
SELECT id, city_nome, coletado_em, temperatura, feels_like, pressure, weather_main, weather_description
FROM weather_history
"""
