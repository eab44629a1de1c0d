"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions._util import col_of

#: From here on, 15 significant digits end at the second decimal or before it.
_LIMIT = 1e12
_SPLIT = 134217729.0  # 2**27 + 1, Dekker's constant for splitting a double in halves


def round2(c: Column | str) -> Column:
    """Round to 15 significant digits, then to 2 decimals with halves away from zero.

    The mean of 20.06 and 20.07 is the double 20.064999999999998; at 15 significant
    digits that is 20.065, which rounds to 20.07 (plain ``F.round`` gives 20.06).
    Conversely 0.52499999999999947 stays below the tie at 15 digits and gives 0.52,
    where rounding the shortest decimal string would give 0.53.

    The rule is decided exactly in double arithmetic, with no decimal types:
    ``p = x * 100`` plus its exact rounding error ``err`` (Dekker: ``x`` split in
    two 26-bit halves, each times 100 is exact) give ``x * 100`` exactly. With
    ``k = floor(p)`` the candidate tie is ``k + 0.5``; the 15-digit rounding of
    ``x`` lands on that tie iff ``|x*100 - (k + 0.5)|`` is below half a 15th-digit
    unit (scaled by 100). Otherwise the side of the tie decides. From 1e12 on,
    15 significant digits leave no more than two decimals, so they are the result
    (there a tie in the shortest decimal form goes away from zero).

    Apply it in a projection after an aggregate (see :func:`rounded`), not inside
    ``agg``, so the aggregate result is computed once.
    """
    x = col_of(c)
    p = x * 100.0
    split = F.lit(_SPLIT) * x
    x_hi = split - (split - x)
    x_lo = x - x_hi
    err = (x_hi * 100.0 - p) + x_lo * 100.0
    k = F.floor(p).cast("double")
    tie = k + 0.5
    z = (p - tie) + err
    half_unit = F.lit(5.0) * F.pow(F.lit(10.0), F.floor(F.log10(F.abs(tie))) - 15)
    up = (k + 1.0) / 100.0
    down = k / 100.0
    exact = (F.when(z > half_unit, up).when(z < -half_unit, down)
             .when(tie > 0, up).otherwise(down))
    return (F.when(x.isNull(), F.lit(None).cast("double"))
            .when(F.abs(x) < F.lit(_LIMIT), exact)
            .otherwise(F.format_string("%.14e", x).cast("double")))


def rounded(df: DataFrame, *columns: str) -> DataFrame:
    """Replace each named column by :func:`round2` of it, keeping column order."""
    names = set(columns)
    return df.select(*[round2(c).alias(c) if c in names else F.col(c) for c in df.columns])
