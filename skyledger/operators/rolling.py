"""Trailing time windows in linear time and without one task per series.

Time is cut into buckets as wide as the window. A reading adds its value to the
running total of its own bucket; in the next one it counts from the beginning until
it leaves the window. One pass over these changes gives every window's total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trailing_count_mean(df: DataFrame, partition_cols: Sequence[str], ts_col: str,
                        value_col: str, width_seconds: int,
                        count_col: str = "readings", mean_col: str = "mean") -> DataFrame:
    """Add, per row, the number and mean of non-null ``value_col`` values of the same
    series with time in (t - width, t], rows at the same instant included."""
    width = width_seconds * 1_000_000
    keys, own = list(partition_cols), [F.col(c) for c in df.columns]
    rows = df.select(F.struct(*own).alias("_row"), *keys, F.unix_micros(ts_col).alias("_t"),
                     F.col(value_col).cast("decimal(24,9)").alias("_v"))
    bucket = F.floor(F.col("_t") / width)

    def change(at: Column, place: Column, sign: int, row: Column) -> Column:
        return F.struct(at.cast("long").alias("at"), place.cast("long").alias("bucket"),
                        F.lit(sign).alias("sign"), row.alias("row"))

    nothing = F.when(F.lit(False), F.col("_row"))
    changes = rows.select(*keys, "_v", F.explode(F.array(
        change(F.col("_t"), bucket, 1, F.col("_row")),
        change((bucket + 1) * width - 1, bucket + 1, 1, nothing),
        change(F.col("_t") + width, bucket + 1, -1, nothing))).alias("_c"))
    w = Window.partitionBy(*keys, "_c.bucket").orderBy("_c.at").rangeBetween(Window.unboundedPreceding, 0)
    n = F.sum(F.when(F.col("_v").isNotNull(), F.col("_c.sign")).otherwise(0)).over(w)
    total = F.sum(F.col("_v") * F.col("_c.sign")).over(w)
    return (changes.select("_c.row", n.alias("_n"), total.cast("double").alias("_total")).where("row is not null")
            .select("row.*", F.col("_n").alias(count_col), F.when(F.col("_n") > 0, F.col("_total") / F.col("_n")).alias(mean_col)))
