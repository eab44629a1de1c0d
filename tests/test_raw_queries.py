"""Queries without expected-result SQL, checked against plain-Python versions over
the sf0.01 tables."""

import json
import unicodedata

import pandas as pd
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.plans import analytics, bronze


def accepted_bodies(data_dir):
    raw = pd.read_parquet(f"{data_dir}/raw_responses.parquet").drop_duplicates("response_id")
    out = {}
    for rid, status, body in zip(raw.response_id, raw.status, raw.body):
        if status != 200:
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if isinstance(doc, dict) and doc:
            out[int(rid)] = doc
    return out


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def test_payload_profile_matches_python(spark, sf001):
    docs = accepted_bodies(sf001)
    stats = {}

    def walk(obj, prefix, rid):
        for key, value in obj.items():
            path = f"{prefix}{key}"
            seen = stats.setdefault(path, [set(), set()])
            seen[1].add(kind(value))
            if value is not None:
                seen[0].add(rid)
            if isinstance(value, dict):
                walk(value, path + ".", rid)

    for rid, doc in docs.items():
        walk(doc, "", rid)
    got = {r.path: (r.payloads, r.json_types, r.total)
           for r in bronze.run_payload_profile(spark, sf001).collect()}
    expected = {p: (len(ids), ",".join(sorted(kinds)), len(docs)) for p, (ids, kinds) in stats.items()}
    assert got == expected


def test_condition_vocabulary_matches_python(spark, sf001):
    h = pd.read_parquet(f"{sf001}/weather_history.parquet")
    counts = h.weather_description.dropna().value_counts()

    def normal(t):
        return " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFC", t).lower()).split())

    normals = {d: normal(d) for d in counts.index}
    variants = pd.Series(normals).value_counts()
    got = {r.weather_description: (r.normal, r.rows, r.variants)
           for r in analytics.run_condition_vocabulary(spark, sf001).collect()}
    assert got == {d: (normals[d], int(n), int(variants[normals[d]])) for d, n in counts.items()}


def test_column_profile_matches_pandas(spark, sf001):
    h = pd.read_parquet(f"{sf001}/weather_history.parquet")
    rows = analytics.run_column_profile(spark, sf001).orderBy("position").collect()
    assert [r.column_name for r in rows] == schemas.HISTORY_COLUMNS
    assert [r.non_null for r in rows] == [int(h[c].notna().sum()) for c in schemas.HISTORY_COLUMNS]
    assert {r.rows for r in rows} == {len(h)}
    assert rows[0].data_type == "bigint" and rows[4].data_type == "timestamp"


def test_surrogate_ids_laws(spark, sf001):
    first = bronze.run_surrogate_ids(spark, sf001)
    pairs = {r.response_id: r.id for r in first.collect()}
    top = spark.read.parquet(f"{sf001}/weather_history.parquet").agg(F.max("id")).first()[0]
    assert set(pairs) == set(accepted_bodies(sf001))
    assert len(set(pairs.values())) == len(pairs) and min(pairs.values()) > top
    assert {r.response_id: r.id for r in bronze.run_surrogate_ids(spark, sf001).collect()} == pairs


def test_bronze_to_silver_matches_python_extraction(spark, sf001):
    docs = accepted_bodies(sf001)
    rows = bronze.run_bronze_to_silver(spark, sf001).collect()
    assert len(rows) == len(docs)
    assert len({r.id for r in rows}) == len(rows)
    by_obs = {}
    for doc in docs.values():
        main = doc.get("main") or {}
        temp = main.get("temp")
        key = (doc.get("name"), doc.get("dt"))
        by_obs.setdefault(key, set()).add(None if temp is None else float(temp))
    for r in rows:
        key = (r.city_nome, int(r.coletado_em.timestamp()) if r.coletado_em else None)
        assert r.temperatura in by_obs[key]
