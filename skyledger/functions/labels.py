"""Derived labels with the product's Portuguese wording.

The label texts and thresholds below are the values dashboards filter on, so they
are kept exactly as the observation history stores them.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions._util import col_of

# HTTP status code -> description stored in status_descricao.
STATUS_LABELS = {
    200: "sucesso",
    400: "requisição inválida",
    401: "chave de API inválida",
    404: "cidade não encontrada",
    429: "limite de requisições atingido",
    500: "erro interno da API",
    502: "erro interno da API",
    503: "API indisponível",
}
STATUS_UNKNOWN = "desconhecido"

# Cloud cover bins, right-closed: (lower, upper] -> label stored in condicao_nuvens.
CLOUD_BINS = [
    (-1, 10, "céu limpo"),
    (10, 25, "poucas nuvens"),
    (25, 50, "nuvens dispersas"),
    (50, 84, "nublado"),
    (84, 100, "totalmente nublado"),
]

# Pressure trend labels and the change (hPa) beyond which a trend is reported.
TREND_FALLING = "alerta: pressão caindo"
TREND_RISING = "melhora: pressão subindo"
TREND_STABLE = "estável"
TREND_THRESHOLD = 2

# Wind direction sectors, 45 degrees each, the first centred on north.
WIND_SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def status_label(code: Column | str) -> Column:
    """Description of an HTTP status code; anything unlisted, null included, is unknown."""
    mapping = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in STATUS_LABELS.items()))
    return F.coalesce(F.try_element_at(mapping, col_of(code).cast("int")), F.lit(STATUS_UNKNOWN))


def cloud_label(cover: Column | str) -> Column:
    """Right-closed cloud cover bins; values outside (-1, 100] or null give null."""
    x = col_of(cover)
    expr = None
    for lower, upper, label in CLOUD_BINS:
        cond = (x > lower) & (x <= upper)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(None).cast("string"))


def trend_label(change: Column | str) -> Column:
    """Falling below -2, rising above 2, otherwise (null and exactly ±2 included) stable."""
    x = col_of(change)
    return (F.when(x < -TREND_THRESHOLD, TREND_FALLING)
            .when(x > TREND_THRESHOLD, TREND_RISING)
            .otherwise(TREND_STABLE))


def wind_sector_index(degrees: Column | str) -> Column:
    """0..7 sector index (N, NE, ..., NW) of a direction in 0-359; null outside."""
    d = col_of(degrees)
    idx = F.pmod(F.floor((d + 22.5) / 45), F.lit(8)).cast("int")
    return F.when((d >= 0) & (d <= 359), idx)
