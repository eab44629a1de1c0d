"""How the provider's payloads change over time."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.time import day_of
from skyledger.plans.bronze import _OUTCOME_SQL, accepted
from skyledger.sources import tables

#: JSON type of each Python type that the parser returns, in the order of reports.
JSON_TYPES = {list: "array", bool: "boolean", type(None): "null", float: "number", dict: "object", str: "string"}


def payload_shape(body: str) -> tuple[str, ...]:
    """The sorted distinct entries ``"<type> <path>"`` of a JSON object.

    Paths join nested keys with dots; the elements of an array have the array's path
    plus ``[]``.
    """
    found = set()
    open_values = [("", json.loads(body, strict=False, parse_int=float))]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{key}" if path else key, v) for key, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        for name, v in inner:
            found.add(f"{JSON_TYPES[type(v)]} {name}")
            if isinstance(v, (dict, list)):
                open_values.append((name, v))
    # Half of a surrogate pair is legal in JSON but not in UTF-8.
    return tuple(sorted(entry.encode("utf-8", "replace").decode() for entry in found))


def _shapes(body: Column) -> Column:
    def read(bodies: pd.Series) -> pd.Series:
        return pd.Series([None if b is None else payload_shape(b) for b in bodies], dtype=object)

    return F.pandas_udf(read, "array<string>")(body)


def payload_type_history(raw: DataFrame) -> DataFrame:
    """Per field path of accepted payloads, the periods over which its JSON types
    stayed the same.

    Weeks start on Monday, 00:00 UTC, by the time of receipt; responses without one are
    left out. ``json_types`` are the distinct types of the path's values in a week;
    successive weeks with equal types form a period, and weeks without the path don't
    end it. ``payloads`` counts the responses of the period that hold the path, nulls
    included. No responses give no rows.

    Each body is walked once, whatever its depth. Payloads have few different shapes, so
    they are counted per week and shape before any path is looked at.
    """
    day = day_of("fetched_at")
    shapes = accepted(raw, F.date_sub(F.next_day(day, "Mon"), 7).alias("week"),
                      _shapes(F.when(F.col("reason").isNull(), F.col("body"))).alias("shape"))
    counted = shapes.where("week IS NOT NULL").groupBy("week", "shape").agg(F.count("*").alias("payloads"))

    # A path has several types within one shape where the elements of an array differ.
    entry = F.split("entry", " ", 2)
    paths = (counted.withColumn("_shape", F.monotonically_increasing_id())
             .select("_shape", "week", "payloads", F.explode("shape").alias("entry"))
             .select("_shape", "week", "payloads", entry[0].alias("type"), entry[1].alias("path"))
             .groupBy("_shape", "week", "path")
             .agg(F.first("payloads").alias("payloads"), F.collect_set("type").alias("types")))
    weekly = paths.groupBy("path", "week").agg(
        F.sum("payloads").alias("payloads"),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))), ",").alias("json_types"))

    in_time = Window.partitionBy("path").orderBy("week")
    changed = ~F.lag("json_types").over(in_time).eqNullSafe(F.col("json_types"))
    return (weekly.withColumn("_changed", changed.cast("int"))
            .withColumn("_period", F.sum("_changed").over(in_time))
            .groupBy("path", "_period")
            .agg(F.min("week").alias("first_week"), F.max("week").alias("last_week"),
                 F.first("json_types").alias("json_types"), F.sum("payloads").alias("payloads"))
            .drop("_period"))


def run_payload_type_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_type_history(tables.raw_responses(spark, data_dir))


PAYLOAD_TYPE_HISTORY_SQL = _OUTCOME_SQL + """
, nodes AS (
  SELECT c.response_id, cast(date_trunc('week', c.fetched_at) AS date) AS week,
         regexp_replace(regexp_replace(t.fullkey[3:], '\\[\\d+\\]', '[]', 'g'), '"', '', 'g') AS path,
         CASE t.type WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                     WHEN 'OBJECT' THEN 'object' WHEN 'VARCHAR' THEN 'string' ELSE 'number' END AS kind
  FROM (SELECT * FROM c WHERE outcome = 'accepted' AND fetched_at IS NOT NULL) c, json_tree(c.body) t
  WHERE t.fullkey <> '$'),
weekly AS (
  SELECT path, week, count(DISTINCT response_id) AS payloads,
         array_to_string(list_sort(list_distinct(list(kind))), ',') AS json_types
  FROM nodes GROUP BY 1, 2),
marked AS (
  SELECT *, json_types IS DISTINCT FROM lag(json_types) OVER (PARTITION BY path ORDER BY week) AS changed
  FROM weekly),
periods AS (
  SELECT *, count(*) FILTER (WHERE changed) OVER (PARTITION BY path ORDER BY week) AS period FROM marked)
SELECT path, min(week) AS first_week, max(week) AS last_week, any_value(json_types) AS json_types,
       sum(payloads)::bigint AS payloads
FROM periods GROUP BY path, period
"""
