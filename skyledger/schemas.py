"""Table schemas of the bronze, silver and gold layers."""

from __future__ import annotations

from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "double": T.DoubleType(), "timestamp": T.TimestampType(), "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def _schema(ddl: str) -> T.StructType:
    """Flat ``name type, ...`` list to a StructType (no session needed at import)."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[typ], True))
    return T.StructType(fields)


# One row per API response as delivered (bronze).
RAW_RESPONSES = _schema(
    "response_id bigint, location string, status int, body string, "
    "fetched_at timestamp, run_id bigint")

# Places to fetch.
LOCATIONS = _schema(
    "location_id bigint, city_id int, city_name string, country string, query string, "
    "latitude double, longitude double, timezone_name string, utc_offset_s int, "
    "active boolean, added_at timestamp")

# Silver observation history: column -> JSON path in the payload, in table order.
# ``id`` is assigned at load time and the two labels are derived.
HISTORY_FIELDS = [
    ("id", "bigint", None),
    ("weather_id", "int", "$.weather[0].id"),
    ("weather_main", "string", "$.weather[0].main"),
    ("weather_description", "string", "$.weather[0].description"),
    ("coletado_em", "timestamp", "$.dt"),
    ("city_id", "int", "$.id"),
    ("city_nome", "string", "$.name"),
    ("temperatura", "double", "$.main.temp"),
    ("feels_like", "double", "$.main.feels_like"),
    ("temp_min", "double", "$.main.temp_min"),
    ("temp_max", "double", "$.main.temp_max"),
    ("pressure", "int", "$.main.pressure"),
    ("humidity", "int", "$.main.humidity"),
    ("pressao_nivel_mar", "int", "$.main.sea_level"),
    ("pressao_solo", "int", "$.main.grnd_level"),
    ("visibilidade", "int", "$.visibility"),
    ("vento_velocidade", "double", "$.wind.speed"),
    ("vento_direcao", "int", "$.wind.deg"),
    ("vento_rajada", "double", "$.wind.gust"),
    ("nuvens_cobertura", "int", "$.clouds.all"),
    ("condicao_nuvens", "string", None),
    ("http_status", "int", "$.cod"),
    ("status_descricao", "string", None),
    ("nascer_sol", "timestamp", "$.sys.sunrise"),
    ("por_sol", "timestamp", "$.sys.sunset"),
    ("sys_type", "int", "$.sys.type"),
    ("sys_id", "int", "$.sys.id"),
    ("pais", "string", "$.sys.country"),
    ("fuso_horario", "int", "$.timezone"),
    ("longitude", "double", "$.coord.lon"),
    ("latitude", "double", "$.coord.lat"),
    ("estacao_base", "string", "$.base"),
]
HISTORY = _schema(", ".join(f"{name} {typ}" for name, typ, _ in HISTORY_FIELDS))
HISTORY_COLUMNS = [name for name, _, _ in HISTORY_FIELDS]

# Keys the payload schema maps: top-level names and children of known objects.
KNOWN_TOP_KEYS = ["coord", "weather", "base", "main", "visibility", "wind", "clouds",
                  "dt", "sys", "timezone", "id", "name", "cod"]
KNOWN_CHILD_KEYS = {
    "coord": ["lon", "lat"],
    "main": ["temp", "feels_like", "temp_min", "temp_max", "pressure", "humidity",
             "sea_level", "grnd_level"],
    "wind": ["speed", "deg", "gust"],
    "clouds": ["all"],
    "sys": ["type", "id", "country", "sunrise", "sunset"],
}

# Explicit payload schema (DDL) used to read raw payload files.
PAYLOAD_DDL = (
    "coord struct<lon: double, lat: double>, "
    "weather array<struct<id: int, main: string, description: string, icon: string>>, "
    "base string, "
    "main struct<temp: double, feels_like: double, temp_min: double, temp_max: double, "
    "pressure: int, humidity: int, sea_level: int, grnd_level: int>, "
    "visibility int, wind struct<speed: double, deg: int, gust: double>, "
    "clouds struct<all: int>, dt bigint, "
    "sys struct<type: int, id: int, country: string, sunrise: bigint, sunset: bigint>, "
    "timezone int, id int, name string, cod int")

# Stored daily summary written by earlier refreshes.
DAILY_STORE = _schema(
    "id bigint, city_nome string, data date, temp_media double, temp_max double, temp_min double")

# Gold tables: name -> (schema, key columns).
GOLD_TABLES = {
    "gold_temperatura_diaria": (_schema(
        "id bigint, city_nome string, data date, temp_media double, temp_max double, "
        "temp_min double"), ["city_nome", "data"]),
    "gold_amplitude_termica": (_schema(
        "id bigint, city_nome string, data date, amplitude double, hora_mais_quente int, "
        "temp_mais_quente double, hora_mais_fria int, temp_mais_fria double"),
        ["city_nome", "data"]),
    "gold_pressao_tendencia": (_schema(
        "id bigint, city_nome string, coletado_em timestamp, pressure int, variacao int, "
        "tendencia string, weather_description string"), ["city_nome", "coletado_em"]),
    "gold_padrao_climatico": (_schema(
        "id bigint, city_nome string, hora int, weather_id int, weather_main string, "
        "weather_description string, ocorrencias int, percentual double"),
        ["city_nome", "hora", "weather_main"]),
    "gold_sensacao_termica": (_schema(
        "id bigint, city_nome string, data date, diff_media double, diff_max double, "
        "hora_maior_divergencia int, condicao_maior_divergencia string"),
        ["city_nome", "data"]),
}

HISTORY_TABLE = "cascacity_weather"
