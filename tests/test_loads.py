"""Repeated loads keep every row once, and failed writes leave tables as they were."""

import os

import pytest
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.json import field, outcome, parse_body
from skyledger.plans import bronze, tables
from skyledger.session import scratch_dir
from skyledger.sources.warehouse import Warehouse
from tests.fixtures import SERIES, history_df


def responses(spark, ids):
    """Made-up responses, one per id, an hour apart."""
    body = '{"dt": %d, "name": "city_a", "main": {"temp": 1.5, "pressure": "1012.0"}}'
    return spark.createDataFrame(
        [(i, "city_a,BR", 200, body % (1_773_968_400 + 3600 * i)) for i in ids],
        "response_id long, location string, status int, body string").withColumn(
        "fetched_at", F.timestamp_seconds(F.lit(2_000_000_000) - F.col("response_id") * 86_400)).withColumn(
        "run_id", F.lit(1).cast("long")).select(*schemas.RAW_RESPONSES.fieldNames())


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, scratch_dir(spark, "warehouse"))


def test_different_loads_add_up_and_a_replay_adds_nothing(spark, warehouse):
    none = spark.createDataFrame([], schemas.HISTORY)
    for ids in ([1, 2, 3], [4, 5], [1, 2, 3], [3, 6]):
        bronze.load_batch(responses(spark, ids), none, warehouse)
    rows = bronze.stored_history(warehouse).collect()
    assert sorted(r.response_id for r in rows) == [1, 2, 3, 4, 5, 6]
    assert len({r.id for r in rows}) == 6 and {r.pressure for r in rows} == {1012}


def test_a_load_reads_only_the_dates_it_touches(spark, warehouse):
    bronze.load_batch(responses(spark, [1, 2]), None, warehouse)
    bronze.load_batch(responses(spark, [100, 101]), None, warehouse)
    days = {r.response_id: r.obs_date for r in bronze.stored_history(warehouse).collect()}
    # Deliberately broken data for this test, among the dates of the first load.
    folder = f"{warehouse.path(bronze.HISTORY).removeprefix('file:')}/obs_date={days[1]}/load_batch=load-bad"
    os.makedirs(folder)
    with open(f"{folder}/part-0.parquet", "w") as broken:
        broken.write("not Parquet")
    added = bronze.load_batch(responses(spark, [100, 102]), None, warehouse).collect()
    assert len(added) == 1 and added[0].id > 4 and days[100] != days[1]
    with pytest.raises(Exception, match="(?i)parquet"):
        bronze.load_batch(responses(spark, [1]), None, warehouse)


def test_ids_continue_after_other_loads_and_stay_when_a_load_runs_again(spark, warehouse):
    bronze.store_history(warehouse, history_df(spark, SERIES), "stored")

    def ids():
        return {r.response_id: r.id for r in bronze.stored_history(warehouse).where("response_id IS NOT NULL").collect()}

    bronze.load_batch(responses(spark, [1, 2]), None, warehouse, "a")
    first = ids()
    assert sorted(first.values()) == [9, 10]
    bronze.load_batch(responses(spark, [1, 2]), None, warehouse, "a")
    assert ids() == first
    bronze.load_batch(responses(spark, [3]), None, warehouse, "b")
    assert ids() == first | {3: 11}


def test_dated_history_and_loads_share_one_table(spark, warehouse):
    assert all(r.created for r in tables.ensure_tables(warehouse).collect())
    assert bronze.stored_history(warehouse).count() == 0
    history = history_df(spark, SERIES)
    tables.write_history_by_date(history, warehouse)
    bronze.load_batch(responses(spark, [1, 2]), history, warehouse)
    assert bronze.stored_history(warehouse).count() == len(SERIES) + 2
    assert not any(r.created for r in tables.ensure_tables(warehouse).collect())


def test_failed_write_keeps_the_table(spark, warehouse):
    warehouse.replace(spark.range(5), "kept")
    with pytest.raises(Exception, match="stop here"):
        warehouse.replace(spark.range(9).withColumn("x", F.raise_error(F.lit("stop here"))), "kept")
    assert warehouse.read("kept").count() == 5
    warehouse.replace(warehouse.read("kept").where("id > 2"), "kept")
    assert warehouse.read("kept").count() == 2


@pytest.mark.parametrize("body,expected", [
    ('{"a": 1}' + " " * 300, "accepted"), ('{"a": 1}{"b": 2}', "malformed"), ('{"a": 1} junk}', "malformed"),
    ("{} junk", "malformed"), ('{"a": 1, "a": 2}', "accepted"), ('{"a": 1},{"b": 2}', "malformed"), ("{}", "empty"),
    ("[]", "empty"), (" \n", "empty"), ("7", "malformed"), ('{"a": ', "malformed"), ("<p>", "malformed")])
def test_body_is_exactly_one_object(spark, body, expected):
    rows = spark.createDataFrame([(200, body)], "status int, body string").withColumn("v", parse_body("body"))
    assert rows.select(outcome("status", "body", F.col("v"))).first()[0] == expected


def test_whole_numbers_written_as_text(spark):
    body = '{"a": "12.0", "b": "1.2e1", "c": "x", "d": 12}'
    v = parse_body(F.lit(body))
    row = spark.range(1).select(*[field(v, f"$.{k}", "int") for k in "abcd"]).first()
    assert tuple(row) == (12, 12, None, 12)


def test_summaries_read_the_stored_history_once(spark, warehouse, monkeypatch):
    history = history_df(spark, SERIES)
    bronze.store_history(warehouse, history, "stored")
    tables.gold_refresh(history, warehouse)
    new, merge, rereading = bronze.load_batch(responses(spark, [1, 2, 30]), None, warehouse), tables.merge_summary, []

    def noting(warehouse, name, source, how):
        if any(f"/{bronze.HISTORY}/" in file for file in source.inputFiles()):
            rereading.append(name)
        merge(warehouse, name, source, how)

    monkeypatch.setattr(tables, "merge_summary", noting)
    tables.update_summaries(warehouse, new)
    assert rereading == []
