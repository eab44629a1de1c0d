"""Validation and typed extraction of raw JSON response bodies.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``), which
gives null for text that is not JSON. Fields are then read by JSON path with an
explicit target type (``try_variant_get``), so a number written as text is read
as that number and a missing field is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions._util import col_of
from skyledger.functions.labels import cloud_label, status_label

HTTP_ERROR = "http_error"
EMPTY = "empty"
MALFORMED = "malformed"
ACCEPTED = "accepted"

_END = "end of body"

_EPOCH_COLUMNS = {"coletado_em", "nascer_sol", "por_sol"}


def _wrapped(body: Column | str) -> Column:
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(F.concat(F.lit("["), col_of(body), F.lit(f',"{_END}"]')))


def _unwrapped(whole: Column) -> Column:
    complete = (F.try_variant_get(whole, "$[1]", "string") == _END) & F.try_variant_get(whole, "$[2]", "variant").isNull()
    return F.when(complete, F.try_variant_get(whole, "$[0]", "variant"))


def parse_body(body: Column | str) -> Column:
    """The body as a VARIANT, null when it is not exactly one JSON document.

    The parser stops after the first document. The body is therefore read as the
    first of two elements of an array, whose last one shows that nothing else came
    between. Of repeated keys in an object, the last one counts.
    """
    return _unwrapped(_wrapped(body))


def with_parsed_body(rows: DataFrame) -> DataFrame:
    """``rows`` with the parsed ``body`` as ``_v``, for jobs that filter on it at once.

    The optimizer copies a projected expression into every filter and field that uses it,
    and would parse each body many times. It never does so with generated columns.
    """
    return (rows.withColumn("_whole", F.explode(F.array(_wrapped("body"))))
            .withColumn("_v", F.explode(F.array(_unwrapped(F.col("_whole"))))).drop("_whole"))


def as_object(v: Column) -> Column:
    """Top-level entries of a JSON object (null unless ``v`` is an object)."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def reject_reason(status: Column | str, body: Column | str, v: Column) -> Column:
    """First reason a response cannot become an observation, null when accepted.

    http_error: status other than 200. empty: blank body, or an empty JSON object
    or array. malformed: not one well-formed JSON document (HTML, cut-off text,
    trailing text after the object) or a JSON value other than an object.
    """
    b = col_of(body)
    # Both tests leave the entries of the object unread.
    hollow = v.isNotNull() & F.regexp_like(b, F.lit(r"^\s*(\{\s*\}|\[\s*\])\s*$"))
    is_object = F.try_variant_get(v, "$", "struct<dt: variant>").isNotNull()
    blank = F.regexp_like(b, F.lit(r"^\s*$"))
    return (F.when(col_of(status) != 200, F.lit(HTTP_ERROR))
            .when(blank | hollow, F.lit(EMPTY))
            .when(v.isNull() | ~is_object, F.lit(MALFORMED)))


def outcome(status: Column | str, body: Column | str, v: Column) -> Column:
    """Reject reason, or ``accepted``."""
    return F.coalesce(reject_reason(status, body, v), F.lit(ACCEPTED))


def _or_as_number(value: Column, v: Column, path: str, typ: str) -> Column:
    """``value``, or where it is null the number at ``path`` as ``typ`` if that is a whole number's type."""
    if typ in ("int", "bigint"):
        return F.coalesce(value, F.try_variant_get(v, path, "double").try_cast(typ))
    return value


def field(v: Column, path: str, typ: str) -> Column:
    """A payload field by JSON path, cast to ``typ``; null when missing or not castable.
    Text such as "12.0" or "1.2e1" is read as the whole number 12."""
    return _or_as_number(F.try_variant_get(v, path, typ), v, path, typ)


def epoch_field(v: Column, path: str) -> Column:
    """An epoch-seconds payload field as an instant."""
    return F.timestamp_seconds(field(v, path, "bigint"))


def _struct_ddl(fields: dict) -> str:
    kinds = []
    for name, kind in fields.items():
        kind = _struct_ddl(kind) if isinstance(kind, dict) else "bigint" if kind == "timestamp" else kind
        kinds.append(f"{name[:-3]}: array<{kind}>" if name.endswith("[0]") else f"{name}: {kind}")
    return f"struct<{', '.join(kinds)}>"


def mapped_fields(v: Column) -> Column:
    """All payload fields that the history maps, as one struct: reading them together
    walks the payload once, reading them by path once for each."""
    fields: dict = {}
    for _, typ, path in schemas.HISTORY_FIELDS:
        if path is not None:
            *parents, last = path.removeprefix("$.").split(".")
            inner = fields
            for parent in parents:
                inner = inner.setdefault(parent, {})
            inner[last] = typ
    return F.try_variant_get(v, "$", _struct_ddl(fields))


def silver_columns(v: Column, id_col: Column | None = None, fields: Column | None = None) -> list[Column]:
    """The 32 history columns of a parsed payload, in table order.

    Only the first element of ``weather`` is used; the labels are derived from
    cloud cover and status code. Pass a column that holds ``mapped_fields(v)`` as
    ``fields``, so that it is read once for all of them.
    """
    fields = mapped_fields(v) if fields is None else fields

    def read(path: str, typ: str) -> Column:
        value = fields
        for name in path.removeprefix("$.").split("."):
            value = F.get(value[name[:-3]], F.lit(0)) if name.endswith("[0]") else value[name]
        return _or_as_number(value, v, path, typ)

    cols = []
    for name, typ, path in schemas.HISTORY_FIELDS:
        if name == "id":
            c = id_col if id_col is not None else F.lit(None).cast("bigint")
        elif name == "condicao_nuvens":
            c = cloud_label(read("$.clouds.all", "int"))
        elif name == "status_descricao":
            c = status_label(read("$.cod", "int"))
        elif name in _EPOCH_COLUMNS:
            c = F.timestamp_seconds(read(path, "bigint"))
        else:
            c = read(path, typ)
        cols.append(c.alias(name))
    return cols
