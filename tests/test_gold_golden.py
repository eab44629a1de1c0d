"""Hand-computed results of the five summaries over an eight-row series, and
the edge cases around nulls, ties, duplicates, zones and several cities."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger.plans import gold
from tests.fixtures import SERIES, history_df, replace_row

D19, D20, D21 = dt.date(2026, 3, 19), dt.date(2026, 3, 20), dt.date(2026, 3, 21)


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_daily_temperature(spark):
    out = by_key(gold.daily_temperature(history_df(spark, SERIES)), "data")
    assert out[(D19,)]["temp_media"] == 24.92
    assert out[(D20,)]["temp_media"] == 23.0
    # 20.06 and 20.07 average to 20.064999999999998: rounds to 20.07, not 20.06.
    assert out[(D21,)]["temp_media"] == 20.07
    assert (out[(D21,)]["temp_max"], out[(D21,)]["temp_min"]) == (20.07, 20.06)


def test_thermal_amplitude(spark):
    out = by_key(gold.thermal_amplitude(history_df(spark, SERIES)), "data")
    assert (out[(D19,)]["amplitude"], out[(D19,)]["hora_mais_quente"], out[(D19,)]["hora_mais_fria"]) == (8.5, 15, 12)
    assert (out[(D20,)]["amplitude"], out[(D20,)]["hora_mais_quente"], out[(D20,)]["hora_mais_fria"]) == (12.0, 15, 1)
    assert out[(D21,)]["amplitude"] == pytest.approx(0.010000000000001563, abs=0)


def test_pressure_trend(spark):
    rows = sorted(gold.pressure_trend(history_df(spark, SERIES)).collect(), key=lambda r: r.coletado_em)
    assert [r.variacao for r in rows] == [None, -2, -3, 3, 2, 0, -4, 1]
    assert [r.tendencia for r in rows] == [
        "estável", "estável", "alerta: pressão caindo", "melhora: pressão subindo",
        "estável", "estável", "alerta: pressão caindo", "estável"]


def test_condition_pattern(spark):
    out = by_key(gold.condition_pattern(history_df(spark, SERIES)), "hora", "weather_main")
    assert out[(12, "Clear")]["percentual"] == 66.67
    assert out[(12, "Clouds")]["percentual"] == 33.33
    assert (out[(15, "Clouds")]["ocorrencias"], out[(15, "Clouds")]["weather_description"]) == (3, "nublado")
    assert out[(1, "Clouds")]["percentual"] == 100.0
    assert all(r["weather_id"] is None for r in out.values())
    assert len(out) == 5


def test_feels_like_gap(spark):
    out = by_key(gold.feels_like_gap(history_df(spark, SERIES)), "data")
    assert (out[(D19,)]["diff_media"], out[(D19,)]["diff_max"]) == (1.25, 2.5)
    assert (out[(D20,)]["diff_media"], out[(D20,)]["diff_max"]) == (1.58, 3.5)
    assert out[(D21,)]["condicao_maior_divergencia"] == "algumas nuvens"
    assert out[(D21,)]["hora_maior_divergencia"] == 15


def test_two_cities_get_the_same_results(spark):
    both = history_df(spark, SERIES, "city_a").unionByName(history_df(spark, SERIES, "city_b"))
    out = by_key(gold.daily_temperature(both), "city_nome", "data")
    assert len(out) == 6
    assert out[("city_b", D21)]["temp_media"] == 20.07


def test_local_days(spark):
    out = by_key(gold.daily_temperature(history_df(spark, SERIES), "America/Sao_Paulo"), "data")
    assert out[(D19,)]["temp_media"] == 23.19
    assert out[(D20,)]["temp_media"] == 25.5
    amp = by_key(gold.thermal_amplitude(history_df(spark, SERIES), "America/Sao_Paulo"), "data")
    assert amp[(D19,)]["hora_mais_fria"] == 22


def test_null_temperature_wins_hottest_but_not_coldest(spark):
    series = replace_row(SERIES, 1, temp=None)
    out = by_key(gold.thermal_amplitude(history_df(spark, series)), "data")
    assert out[(D19,)]["hora_mais_quente"] == 12
    assert out[(D19,)]["temp_mais_quente"] == 28.5
    assert out[(D19,)]["hora_mais_fria"] == 18
    gap = by_key(gold.feels_like_gap(history_df(spark, series)), "data")
    assert gap[(D19,)]["hora_maior_divergencia"] == 12


def test_tie_goes_to_the_earliest(spark):
    series = replace_row(SERIES, 3, temp=28.5)
    out = by_key(gold.thermal_amplitude(history_df(spark, series)), "data")
    assert out[(D19,)]["hora_mais_quente"] == 15


def test_duplicate_rows_count(spark):
    series = SERIES + [(9,) + SERIES[1][1:]]
    df = history_df(spark, series)
    assert by_key(gold.daily_temperature(df), "data")[(D19,)]["temp_media"] == 25.81
    assert by_key(gold.condition_pattern(df), "hora", "weather_main")[(15, "Clouds")]["ocorrencias"] == 4
    trend = gold.pressure_trend(df).collect()
    assert len(trend) == 8


def test_null_condition_counts_in_the_hour_total(spark):
    series = replace_row(SERIES, 5, main=None)
    out = by_key(gold.condition_pattern(history_df(spark, series)), "hora", "weather_main")
    assert (12, "Clouds") not in out
    assert out[(12, "Clear")]["percentual"] == 66.67


def test_rows_without_city_or_time_are_left_out(spark):
    series = SERIES + [(10, None, 5.0, 5.0, 1000, "Clear", "x")]
    assert gold.daily_temperature(history_df(spark, series)).count() == 3


def test_empty_history(spark):
    empty = history_df(spark, [])
    for transform in (gold.daily_temperature, gold.thermal_amplitude, gold.pressure_trend,
                      gold.condition_pattern, gold.feels_like_gap):
        assert transform(empty).count() == 0


def test_local_amplitude_uses_each_place_zone(spark):
    # Made-up places: city id 1 twice (lowest location_id wins), no row for id 2.
    places = spark.createDataFrame(
        [(5, 1, "America/Sao_Paulo"), (9, 1, "Asia/Tokyo")],
        "location_id long, city_id int, timezone_name string")
    a = history_df(spark, SERIES, "city_a").withColumn("city_id", F.lit(1))
    b = history_df(spark, SERIES, "city_b").withColumn("city_id", F.lit(2))
    out = by_key(gold.thermal_amplitude_local(a.unionByName(b), places), "city_nome", "data")
    assert out[("city_a", D19)]["hora_mais_fria"] == 22   # 01:00 UTC is 22:00 in Sao Paulo
    assert out[("city_b", D20)]["hora_mais_fria"] == 1    # no place: UTC


def test_gap_of_exactly_three_hours_is_not_listed(spark):
    from skyledger.plans import analytics

    # Made-up times: gaps of 3 h (not listed), 3 h 1 s and 0 s (repeated instant).
    series = [(1, "2026-03-19 00:00:00", 20.0, 20.0, 1010, "Clear", "x"),
              (2, "2026-03-19 03:00:00", 20.0, 20.0, 1010, "Clear", "x"),
              (3, "2026-03-19 06:00:01", 20.0, 20.0, 1010, "Clear", "x"),
              (4, "2026-03-19 06:00:01", 20.0, 20.0, 1010, "Clear", "x")]
    rows = analytics.observation_gaps(history_df(spark, series)).collect()
    assert [(r.gap_start.hour, r.gap_end.hour, r.gap_seconds) for r in rows] == [(3, 6, 10801)]


def test_heat_wave_needs_three_consecutive_hot_days(spark):
    from skyledger.plans import analytics

    # Made-up daily peaks: 19-21 hot (a run), 22 missing, 23-24 hot (too short).
    days = ["2026-03-19", "2026-03-20", "2026-03-21", "2026-03-23", "2026-03-24"]
    series = [(i + 1, f"{d} 15:00:00", 32.0 + i, 30.0, 1010, "Clear", "x") for i, d in enumerate(days)]
    rows = analytics.heat_wave_streaks(history_df(spark, series)).collect()
    assert [(r.start_date, r.end_date, r.days, r.peak) for r in rows] == [(D19, D21, 3, 34.0)]


def test_hottest_cities_rank_ties_by_name(spark):
    from skyledger.plans import analytics

    # Made-up peaks on one day: b and a tie at 30, c is hotter.
    rows = (history_df(spark, [(1, "2026-03-19 12:00:00", 30.0, 30.0, 1010, "Clear", "x")], "b")
            .unionByName(history_df(spark, [(2, "2026-03-19 13:00:00", 30.0, 30.0, 1010, "Clear", "x")], "a"))
            .unionByName(history_df(spark, [(3, "2026-03-19 14:00:00", 31.0, 30.0, 1010, "Clear", "x")], "c")))
    out = sorted((r.rank, r.city_nome) for r in analytics.hottest_cities_daily(rows).collect())
    assert out == [(1, "c"), (2, "a"), (3, "b")]
