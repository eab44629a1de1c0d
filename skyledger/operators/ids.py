"""Surrogate ids assigned in parallel.

Rows are spread over hash buckets of bounded size; a small table of bucket sizes
gives each bucket its offset, and ``row_number`` runs inside each bucket. No task
sees more than its bucket, and the same input set always receives the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import checkpointed

#: About as many rows are numbered in one task.
ROWS_PER_BUCKET = 1 << 18


def assign_ids(df: DataFrame, order_cols: Sequence[str], start_after: int, id_col: str = "id",
               rows_per_bucket: int = ROWS_PER_BUCKET, checkpointed_input: bool = False) -> DataFrame:
    """Add ``id_col`` with distinct ids greater than ``start_after``.

    ``order_cols`` must identify rows uniquely for the result to be repeatable.
    Rows are counted before they are numbered, so ``df`` is checkpointed first
    (skipped when the caller passes an already checkpointed frame).
    """
    rows = df if checkpointed_input else checkpointed(df)
    buckets = -(-rows.count() // rows_per_bucket) or 1
    keyed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order_cols), F.lit(buckets)))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
               .select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols))
    return (keyed.withColumn("_place", place).join(offsets, "_bucket")
            .withColumn(id_col, F.lit(int(start_after)) + F.col("_offset") + F.col("_place"))
            .drop("_bucket", "_offset", "_place"))


def max_id(df: DataFrame, id_col: str = "id") -> int:
    """Largest id of a table, 0 when it is empty."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0
