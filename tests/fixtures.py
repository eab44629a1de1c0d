"""Small hand-made observation series used by the tests (invented values)."""

from __future__ import annotations

import datetime as dt

from skyledger import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


# id, coletado_em, temperatura, feels_like, pressure, weather_main, weather_description
SERIES = [
    (1, "2026-03-19 12:00:00", 20.0, 19.5, 1015, "Clear", "céu limpo"),
    (2, "2026-03-19 15:00:00", 28.5, 31.0, 1013, "Clouds", "nublado"),
    (3, "2026-03-19 18:00:00", 26.25, 27.0, 1010, "Rain", "chuva leve"),
    (4, "2026-03-20 01:00:00", 18.0, 17.0, 1013, "Clouds", "nuvens dispersas"),
    (5, "2026-03-20 12:00:00", 21.0, 21.25, 1015, "Clouds", "nublado"),
    (6, "2026-03-20 15:00:00", 30.0, 33.5, 1015, "Clouds", "nublado"),
    (7, "2026-03-21 12:00:00", 20.06, 20.06, 1011, "Clear", "céu limpo"),
    (8, "2026-03-21 15:00:00", 20.07, 19.07, 1012, "Clouds", "algumas nuvens"),
]


def history_rows(series=SERIES, city="city_a"):
    rows = []
    for i, t, temp, feels, pressure, main, desc in series:
        row = {c: None for c in schemas.HISTORY_COLUMNS}
        row.update(id=i, coletado_em=ts(t) if t else None, city_nome=city, temperatura=temp,
                   feels_like=feels, pressure=pressure, weather_main=main,
                   weather_description=desc)
        rows.append(tuple(row[c] for c in schemas.HISTORY_COLUMNS))
    return rows


def history_df(spark, series=SERIES, city="city_a"):
    return spark.createDataFrame(history_rows(series, city), schemas.HISTORY)


def replace_row(series, row_id, **changes):
    names = ["id", "t", "temp", "feels", "pressure", "main", "desc"]
    out = []
    for row in series:
        if row[0] == row_id:
            d = dict(zip(names, row))
            d.update(changes)
            row = tuple(d[n] for n in names)
        out.append(row)
    return out
