"""Text normalisation of weather descriptions."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACES = re.compile(r"\s+")


def normal_form(text: str | None) -> str | None:
    """NFC, lower case, surrounding blanks removed, inner blank runs collapsed.

    NFC is applied again after lower-casing so that the result is a fixed point.
    """
    if text is None:
        return None
    folded = unicodedata.normalize("NFC", unicodedata.normalize("NFC", text).lower())
    return _SPACES.sub(" ", folded).strip()


def normal_form_udf(c: Column | str) -> Column:
    """:func:`normal_form` as a vectorised (Arrow) UDF; Spark has no Unicode
    normalisation of its own. Each distinct text of a batch is normalised once."""
    def normalise(texts: pd.Series) -> pd.Series:
        known = {t: normal_form(t) for t in texts.dropna().unique()}
        return pd.Series([known.get(t) for t in texts], dtype=object)

    return F.pandas_udf(normalise, T.StringType())(c)


def blank_trim(c: Column) -> Column:
    """Remove leading and trailing white space (not only the space character)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def place_key(c: Column) -> Column:
    """Matching key of a place text: trimmed and lower-cased, accents kept."""
    return F.lower(blank_trim(c))
