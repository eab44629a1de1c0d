"""Intermediate tables in the shared folder, size-checked joins and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.session import scratch_dir

#: Most rows of narrow columns that one broadcast may hold.
BROADCAST_ROWS = 1_000_000
#: Texts that Spark hands to Python at a time. Its default of 10,000 takes hundreds
#: of megabytes outside the heap when texts are long.
TEXTS_AT_ONCE = 1000


def small_batches(spark: SparkSession) -> None:
    """Let the session pass texts to Python in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_AT_ONCE))


class Workspace:
    """Tables that one run of an operator writes below the shared checkpoint folder.

    Written tables cut the lineage and survive the loss of executors. ``drop``
    removes a table that nothing needs any more; only tables written by this
    object can be dropped.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.root = scratch_dir(spark, name)
        self._paths: dict[str, str] = {}

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return it read back."""
        path = f"{self.root}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        self._paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def join_small(big: DataFrame, small: DataFrame, on: str | list[str],
               how: str = "inner") -> DataFrame:
    """Join with a staged narrow table: broadcast up to ``BROADCAST_ROWS`` rows,
    an ordinary shuffled join beyond."""
    fits = small.count() <= BROADCAST_ROWS
    return big.join(F.broadcast(small) if fits else small, on, how)


def running_total(df: DataFrame, keys: list[str], order: str, tie: str, amount: str,
                  out: str, rows_per_slice: int = 4096) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the earlier rows of the same ``keys``.

    Rows are ordered by ``order``, a 64-bit hash, then ``tie``. The hash range is
    cut into slices of about ``rows_per_slice`` rows; each slice is summed alone
    and starts at the total of the slices before it, so a key that holds a large
    share of all rows is spread over many tasks. ``df`` should be staged: it is
    read more than once.
    """
    slices = max(1, df.count() // rows_per_slice)
    upper = F.shiftrightunsigned(F.col(order), 33)
    sliced = df.withColumn("_slice", F.shiftrightunsigned(upper * F.lit(slices), 31))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(*keys, "_slice").agg(F.sum(amount).alias("_sum"))
              .select(*keys, "_slice",
                      F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    matched = None
    for name in [*keys, "_slice"]:
        same = F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}"))
        matched = same if matched is None else matched & same
    inside = Window.partitionBy(*keys, "_slice").orderBy(order, tie).rowsBetween(
        Window.unboundedPreceding, -1)
    return (sliced.alias("a").join(starts.alias("b"), matched).select("a.*", "b._start")
            .withColumn(out, F.col("_start") + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .drop("_slice", "_start"))
