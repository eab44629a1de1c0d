"""Keyed merges of a summary table: upsert and insert-if-absent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ids import assign_ids, max_id
from skyledger.session import checkpointed


class DuplicateKeyError(ValueError):
    """The merge source holds a key more than once."""


def check_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError` when a key occurs twice (a distributed check)."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"merge source repeats key {dup[0].asDict()}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           id_col: str = "id", source_is_grouped: bool = False) -> DataFrame:
    """Insert new keys, overwrite every value column of existing ones, delete nothing.

    A null in the source overwrites a stored value. Existing rows keep their id;
    new rows get distinct ids above every target id. The source is computed once. It
    must not repeat a key; a repeat raises before the target is read. Pass
    ``source_is_grouped`` when the source is an aggregate grouped by exactly
    ``keys`` (unique by construction), which skips that check's extra pass.
    """
    source = checkpointed(source)
    if not source_is_grouped:
        check_unique(source, keys)
    values = [c for c in source.columns if c not in keys and c != id_col]
    t = target.select(*keys, id_col, *[F.col(c).alias(f"_t_{c}") for c in values])
    # Every source row gets a new id; those of known keys are not used.
    s = assign_ids(source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in values]), keys,
                   start_after=max_id(target, id_col), id_col="_new_id", checkpointed_input=True)
    return t.join(s, list(keys), "full").select(
        F.coalesce(id_col, "_new_id").alias(id_col), *keys,
        *[F.when(F.col("_new_id").isNotNull(), F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c)
          for c in values])


def insert_if_absent(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep every target row unchanged and add source rows whose key is unseen."""
    unseen = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(unseen.select(*target.columns))
