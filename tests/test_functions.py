"""Rounding, labels, time buckets and JSON validation."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions import labels
from skyledger.functions.json import epoch_field, field, parse_body, reject_reason, silver_columns, with_parsed_body
from skyledger.functions.numeric import rounded
from skyledger.functions.text import normal_form
from skyledger.plans import bronze


def exact_round2(x):
    d = Decimal(x)  # exact binary value of the double
    if d == 0:
        return 0.0
    exp = d.adjusted()
    d15 = d.quantize(Decimal(1).scaleb(exp - 14), rounding="ROUND_HALF_EVEN")
    return float(d15.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_round2_matches_exact_decimal_rounding(spark):
    rnd = random.Random(7)
    values = [20.064999999999998, 0.5249999999999995, -0.8849999999999995, 2.675, -2.675, 0.005]
    for n in range(1, 30):
        for _ in range(60):
            xs = [round(rnd.uniform(-30, 45), 2) for _ in range(n)]
            values.append(sum(xs) / n)
    values += [rnd.uniform(1, 10) * 10 ** e for e in range(9, 12) for _ in range(40)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = {r.i: r.x for r in rounded(df, "x").collect()}
    assert all(got[i] == exact_round2(v) for i, v in enumerate(values))


@pytest.mark.parametrize("code,label", [(200, "sucesso"), (401, "chave de API inválida"),
                                        (502, "erro interno da API"), (418, "desconhecido"),
                                        (None, "desconhecido")])
def test_status_label(spark, code, label):
    assert spark.createDataFrame([(code,)], "c int").select(labels.status_label("c")).first()[0] == label


@pytest.mark.parametrize("cover,label", [(0, "céu limpo"), (10, "céu limpo"), (11, "poucas nuvens"),
                                         (25, "poucas nuvens"), (26, "nuvens dispersas"),
                                         (50, "nuvens dispersas"), (51, "nublado"), (84, "nublado"),
                                         (85, "totalmente nublado"), (100, "totalmente nublado"),
                                         (-1, None), (101, None), (None, None)])
def test_cloud_label_bins_are_right_closed(spark, cover, label):
    assert spark.createDataFrame([(cover,)], "c int").select(labels.cloud_label("c")).first()[0] == label


@pytest.mark.parametrize("change,label", [(-3, labels.TREND_FALLING), (-2, labels.TREND_STABLE),
                                          (2, labels.TREND_STABLE), (3, labels.TREND_RISING),
                                          (None, labels.TREND_STABLE)])
def test_trend_label(spark, change, label):
    assert spark.createDataFrame([(change,)], "c int").select(labels.trend_label("c")).first()[0] == label


# Made-up response bodies for validation; not real API output.
BODIES = [
    (401, '{"cod": "401", "message": "invalid key"}', "http_error"),
    (200, "{}", "empty"),
    (200, "   ", "empty"),
    (200, "[]", "empty"),
    (200, "<html><body>down</body></html>", "malformed"),
    (200, '{"coord": {"lon": -50.0', "malformed"),
    (200, "[1, 2]", "malformed"),
    (200, '"text"', "malformed"),
    (200, '{"a": 1} trailing', "malformed"),
    (200, '{"name": "x"}', None),
]


@pytest.mark.parametrize("status,body,reason", BODIES)
def test_reject_reason(spark, status, body, reason):
    df = spark.createDataFrame([(status, body)], "status int, body string")
    assert df.select(reject_reason("status", "body", parse_body("body"))).first()[0] == reason


SAMPLE = """{
  "coord": {"lon": -50.0, "lat": -25.0},
  "weather": [
    {"id": 802, "main": "Clouds", "description": "nuvens dispersas", "icon": "03n"},
    {"id": 701, "main": "Mist", "description": "névoa", "icon": "50n"}
  ],
  "base": "stations",
  "main": {"temp": 18.0, "feels_like": 17.0, "temp_min": 16.5, "temp_max": 19.5,
           "pressure": 1013, "humidity": 80, "sea_level": 1013, "grnd_level": 930},
  "visibility": "10000",
  "wind": {"speed": 3.1, "deg": 90},
  "clouds": {"all": 50},
  "dt": 1773968400,
  "sys": {"type": 1, "id": 100, "country": "BR", "sunrise": 1773913080, "sunset": 1773956760},
  "timezone": -10800, "id": 1, "name": "city_a", "cod": "200", "rain": {"1h": 0.5}
}"""


def test_sample_payload_flattens_to_the_history_columns(spark):
    row = spark.createDataFrame([(SAMPLE,)], "body string").select(
        *silver_columns(parse_body("body"))).first()
    assert row.weather_main == "Clouds" and row.weather_description == "nuvens dispersas"
    assert row.coletado_em.isoformat().startswith("2026-03-20T01:00")
    assert row.condicao_nuvens == "nuvens dispersas" and row.status_descricao == "sucesso"
    assert row.visibilidade == 10000 and row.http_status == 200
    assert row.vento_rajada is None


def test_empty_weather_list_gives_null_condition(spark):
    row = spark.createDataFrame([('{"weather": [], "name": "x"}',)], "body string").select(
        *silver_columns(parse_body("body"))).first()
    assert row.weather_main is None and row.city_nome == "x"


def test_history_fields_are_read_together_and_as_by_path(spark, capsys):
    # Bodies made up for this test, with values of unexpected kinds.
    bodies = [SAMPLE, '{"main": 5, "weather": {"id": 1}, "name": {"a": 1}, "dt": "1.7e9"}', '{"dt": 1.5, "wind": {"deg": "12.0"}}',
              '{"weather": [7, {"id": 2}], "main": {"temp": "x", "pressure": 1e12, "humidity": true}}', "[1]", "{}", "<p>"]
    raw = spark.createDataFrame([(i, "city_a", 200, b) for i, b in enumerate(bodies)],
                                "response_id long, location string, status int, body string")
    silver = bronze.classified(raw).select("response_id", *silver_columns(F.col("_v"), fields=F.col("_fields")))
    mapped = [(name, typ, path) for name, typ, path in schemas.HISTORY_FIELDS if path]
    v = parse_body("body")
    by_path = raw.select("response_id", *[(epoch_field(v, path) if typ == "timestamp" else field(v, path, typ)).alias(name)
                                          for name, typ, path in mapped])
    assert sorted(silver.select(*by_path.columns).collect(), key=str) == sorted(by_path.collect(), key=str)
    capsys.readouterr()
    silver.explain()
    assert "$.main.temp" not in capsys.readouterr().out


def test_normal_form_is_a_fixed_point():
    for text in ["  Céu  Limpo ", "céu limpo", "CHUVA\tleve"]:
        once = normal_form(text)
        assert normal_form(once) == once
    assert normal_form("céu  LIMPO ") == normal_form("céu limpo")


@pytest.mark.parametrize("deg,sector", [(0, "N"), (22, "N"), (23, "NE"), (67, "NE"), (68, "E"),
                                        (337, "NW"), (338, "N"), (359, "N"), (360, None),
                                        (-1, None), (None, None)])
def test_wind_sectors(spark, deg, sector):
    idx = spark.createDataFrame([(deg,)], "d int").select(labels.wind_sector_index("d")).first()[0]
    assert (None if idx is None else labels.WIND_SECTORS[idx]) == sector


def test_round2_edge_values(spark):
    df = spark.createDataFrame([(1, None), (2, float("nan")), (3, 123456789012.345), (4, -0.004),
                                (5, 12345678901234.56)],
                               "i int, x double")
    got = {r.i: r.x for r in rounded(df, "x").collect()}
    assert got[1] is None
    assert got[2] != got[2]  # NaN stays NaN
    assert got[3] == 123456789012.35
    assert got[4] == 0.0
    assert got[5] == 12345678901234.6  # 15 digits


def test_filtered_bodies_are_parsed_once(spark, capsys):
    # Made-up bodies; the third has a second document after the first.
    rows = spark.createDataFrame([(200, '{"id": "7", "dt": 5}'), (500, '{"id": 8}'), (200, '{"id": 9}, "x"')],
                                 "status int, body string")
    v = F.col("_v")
    ids = (with_parsed_body(rows).where(reject_reason("status", "body", v).isNull())
           .select(field(v, "$.id", "int").alias("id")).where("id IS NOT NULL"))
    assert [r.id for r in ids.collect()] == [7]
    capsys.readouterr()
    ids.explain()
    assert capsys.readouterr().out.count("parseJson") == 1
