"""The row of the same series nearest to a fixed time before each row.

Series are split by day, so none of them is sorted by a single task; a reading near
midnight is also given to the day that may need it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DAY = 86_400_000_000


def nearest_before(df: DataFrame, keys: Sequence[str], ts_col: str, id_col: str, value_cols: Sequence[str],
                   seconds: int, tolerance: int, out_col: str) -> DataFrame:
    """Add the struct ``out_col`` with ``id_col`` and ``value_cols`` of the row whose time
    is nearest to ``seconds`` before each row's own, at most ``tolerance`` seconds off
    (less than a day); null if there is none.

    Ties go to the earlier time, then to the lowest id. Rows with a null key or time match
    nothing.
    """
    offset, reach = seconds * 1_000_000, tolerance * 1_000_000
    at = F.unix_micros(ts_col)
    known = df.dropna(subset=[*keys, ts_col])
    # Of rows at the same instant only the one with the lowest id can be found.
    earlier = (known.groupBy(*keys, at.alias("_at"))
               .agg(F.min_by(F.struct(id_col, *value_cols), F.col(id_col)).alias("_found"))
               .withColumn("_found", F.struct("_at", "_found")))
    days = F.array_distinct(F.transform(F.array(*[F.lit(d) for d in (-reach, 0, reach)]),
                                        lambda d: F.floor((F.col("_at") + d) / _DAY)))
    earlier = earlier.select(*keys, F.explode(days).alias("_day"), "_at", "_found", F.lit(None).alias("_row"))
    sought = df.select(*keys, F.floor((at - offset) / _DAY).alias("_day"), (at - offset).alias("_at"),
                       F.lit(None).alias("_found"), F.struct(*[F.col(c) for c in df.columns]).alias("_row"))
    by = Window.partitionBy(*keys, "_day")
    until = (Window.unboundedPreceding, Window.currentRow)
    near = (earlier.unionByName(sought)
            .withColumn("_before", F.last("_found", ignorenulls=True).over(by.orderBy("_at").rangeBetween(*until)))
            .withColumn("_after", F.last("_found", ignorenulls=True).over(by.orderBy(F.desc("_at")).rangeBetween(*until)))
            .where("_row IS NOT NULL"))
    gap = [F.abs(F.col(f"{side}._at") - F.col("_at")) for side in ("_before", "_after")]
    best = (F.when((gap[0] <= reach) & (gap[1].isNull() | (gap[0] <= gap[1])), F.col("_before._found"))
            .when(gap[1] <= reach, F.col("_after._found")))
    return near.select("_row.*", best.alias(out_col))
