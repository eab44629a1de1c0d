"""Keyed merges, the warehouse tables and replay-safe loads."""

import pytest
from pyspark.sql import functions as F

from skyledger.operators.merge import DuplicateKeyError, insert_if_absent, upsert
from skyledger.plans import bronze, gold, tables
from skyledger.session import scratch_dir
from skyledger.sources.warehouse import Warehouse
from tests.fixtures import SERIES, history_df, ts


def test_upsert_null_wins_ids_kept_and_target_only_rows_remain(spark):
    target = spark.createDataFrame([(1, "a", 10.0), (2, "b", 20.0)], "id long, k string, v double")
    source = spark.createDataFrame([("a", None), ("c", 30.0)], "k string, v double")
    out = {r.k: (r.id, r.v) for r in upsert(target, source, ["k"]).collect()}
    assert out["a"] == (1, None)
    assert out["b"] == (2, 20.0)
    assert out["c"][1] == 30.0 and out["c"][0] > 2


def test_upsert_rejects_a_repeated_source_key(spark):
    target = spark.createDataFrame([(1, "a", 10.0)], "id long, k string, v double")
    source = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "k string, v double")
    with pytest.raises(DuplicateKeyError):
        upsert(target, source, ["k"])


def test_insert_if_absent_keeps_stored_rows(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    source = spark.createDataFrame([("a", 9), ("b", 2)], "k string, v int")
    assert sorted(insert_if_absent(target, source, ["k"]).collect()) == [("a", 1), ("b", 2)]


def test_gold_refresh_twice_changes_nothing(spark):
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    history = history_df(spark, SERIES)
    first = {r.table_name: r.row_count for r in tables.gold_refresh(history, warehouse).collect()}
    snapshot = {n: sorted(warehouse.read(n).collect()) for n in first}
    second = {r.table_name: r.row_count for r in tables.gold_refresh(history, warehouse).collect()}
    assert first == second == {"gold_temperatura_diaria": 3, "gold_amplitude_termica": 3,
                               "gold_pressao_tendencia": 8, "gold_padrao_climatico": 5,
                               "gold_sensacao_termica": 3}
    assert snapshot == {n: sorted(warehouse.read(n).collect()) for n in first}


def test_late_row_does_not_change_stored_trend(spark):
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    tables.gold_refresh(history_df(spark, SERIES), warehouse)
    late = SERIES + [(9, "2026-03-19 16:00:00", 25.0, 25.0, 1009, "Rain", "chuva leve")]
    tables.gold_refresh(history_df(spark, late), warehouse)
    rows = {r.coletado_em.hour + 100 * r.coletado_em.day: r.variacao
            for r in warehouse.read("gold_pressao_tendencia").collect()}
    assert rows[1916] == -4 and rows[1918] == -3


def test_partition_rewrite_leaves_other_days(spark):
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    history = history_df(spark, SERIES)
    tables.write_history_by_date(history, warehouse)
    one_day = history.filter(F.col("id") == 4)
    out = {r.obs_date.day: r.rows for r in tables.write_history_by_date(one_day, warehouse).collect()}
    assert out == {19: 3, 20: 1, 21: 2}


# Made-up raw responses for load tests.
def raw_df(spark):
    body = '{"weather": [{"main": "Clear", "description": "céu limpo"}], "main": {"temp": %s}, "dt": %d, "name": "city_a", "cod": 200}'
    rows = [(1, "city_a,BR", 200, body % ("20.5", 1773968400)),
            (1, "city_a,BR", 200, body % ("20.5", 1773968400)),
            (2, "city_a,BR", 200, body % ('"21.5"', 1773972000)),
            (3, "city_a,BR", 200, "{}"),
            (4, "city_a,BR", 503, "<html>busy</html>")]
    return (spark.createDataFrame(rows, "response_id long, location string, status int, body string")
            .withColumn("fetched_at", F.current_timestamp()).withColumn("run_id", F.lit(1).cast("long")))


def test_load_batch_is_idempotent_and_quarantines(spark):
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    history = history_df(spark, SERIES)
    rows = bronze.load_batch(raw_df(spark), history, warehouse).collect()
    assert len(rows) == 2 and min(r.id for r in rows) > 8
    assert sorted(r.temperatura for r in rows) == [20.5, 21.5]
    bronze.load_batch(raw_df(spark), history, warehouse)
    assert warehouse.read(bronze.HISTORY).count() == 2
    assert sorted(r.reason for r in warehouse.read(bronze.REJECTS).collect()) == ["empty", "http_error"]


def test_unknown_history_column_fails(spark):
    df = history_df(spark, SERIES).withColumn("rain_1h", F.lit(0.5))
    with pytest.raises(ValueError):
        bronze.check_history_columns(df)


def test_condition_pattern_follows_from_daily_counts(spark):
    """Only the given dates are counted anew, and totals, shares and modes are those of a
    full count."""
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    history = history_df(spark, SERIES).union(history_df(spark, SERIES[2:6] * 2, "city_b"))
    tables.write_history_by_date(history, warehouse)
    cities = history.select("city_nome").distinct()
    tables.store_day_counts(warehouse, [])
    late = history_df(spark, [(20, "2026-03-19 15:30:00", 1.0, 1.0, 1000, "Clouds", "algumas nuvens"),
                              (21, "2026-03-20 15:30:00", 1.0, 1.0, 1000, "Clouds", "algumas nuvens")])
    bronze.store_history(warehouse, late, "late")
    before = warehouse.read(tables.DAY_COUNTS).where("obs_date = '2026-03-20'").collect()
    tables.store_day_counts(warehouse, [ts("2026-03-19 00:00:00").date()])
    assert sorted(map(str, warehouse.read(tables.DAY_COUNTS).where("obs_date = '2026-03-20'").collect())) == sorted(map(str, before))
    tables.store_day_counts(warehouse, [ts("2026-03-20 00:00:00").date()])
    found = tables.pattern_of_stored_counts(warehouse, cities).collect()
    assert sorted(map(str, found)) == sorted(map(str, gold.condition_pattern(history.union(late)).collect()))


def test_only_own_old_versions_are_removed(spark):
    root = scratch_dir(spark, "warehouse")
    first = Warehouse(spark, root)
    first.replace(spark.range(1), "kept")
    second = Warehouse(spark, root)
    for n in range(2, 6):
        second.replace(second.read("kept").union(spark.range(1)), "kept")
        assert first.read("kept").count() == n
    versions, _ = second._children("kept")
    assert versions == ["v-00000001", "v-00000004", "v-00000005"]
