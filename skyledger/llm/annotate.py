"""Add columns computed from a text column, keeping all other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from skyledger.llm.workspace import small_batches

#: Makes, once per task, a function from texts to one array per new column.
Scorer = Callable[[], Callable[[pa.Array], list[pa.Array]]]


def annotate(df: DataFrame, text_col: str, new: dict[str, T.DataType], scorer: Scorer) -> DataFrame:
    """``df`` with the columns ``new``; columns of the same names are replaced."""
    small_batches(df.sparkSession)
    df = df.select(*[f"`{c}`" for c in df.columns if c not in new])
    names = [*df.columns, *new]
    place = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *score(batch.column(place))], names)

    fields = [T.StructField(name, kind) for name, kind in new.items()]
    return df.mapInArrow(run, T.StructType([*df.schema.fields, *fields]))
