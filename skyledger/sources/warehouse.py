"""A folder of Parquet tables that jobs append to and replace.

Tables are plain Parquet datasets under one root (which should be shared
storage on a cluster). Dated tables are partitioned by day so that a refresh
rewrites only the partitions it touches (dynamic partition overwrite). Other
tables keep each content in a version folder of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skyledger.session import checkpointed

_VERSION = "v-"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, list[str]] = {}

    def _children(self, name: str) -> tuple[list[str], object]:
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(found), lambda child: fs.exists(folder.suffix(f"/{child}/_SUCCESS"))

    def _remove(self, version: str) -> None:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(version)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    def path(self, name: str) -> str:
        """Folder that holds the table's data: its newest complete version, if it has any."""
        children, complete = self._children(name)
        versions = [c for c in children if c.startswith(_VERSION) and complete(c)]
        return f"{self.root}/{name}/{versions[-1]}" if versions else f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        children, complete = self._children(name)
        return any(complete(c) if c.startswith(_VERSION) else c != "_temporary" for c in children)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The table, or an empty frame with ``schema`` when it does not exist yet."""
        if self.exists(name):
            reader = self.spark.read if schema is None else self.spark.read.schema(schema)
            df = reader.parquet(self.path(name))
            return df.select(*schema.fieldNames()) if schema is not None else df
        if schema is None:
            raise FileNotFoundError(self.path(name))
        return self.spark.createDataFrame([], schema)

    @staticmethod
    def _balanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        """Group rows of a table partition into few tasks before writing; adaptive
        execution splits a skewed (hot) partition and merges small ones."""
        return df.hint("rebalance", *partition_by) if partition_by else df

    def append(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
        writer = self._balanced(df, partition_by).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def replace(self, df: DataFrame, name: str, partition_by: Sequence[str] = (),
                checkpointed_input: bool = False) -> None:
        """Write ``df`` as the table's new content.

        Partitions to be replaced may be read by ``df``, so it is checkpointed first
        (skipped when the caller passes an already checkpointed frame).
        With ``partition_by``, only partitions present in ``df`` are replaced
        (dynamic partition overwrite); other partitions stay. Without, the content is
        written as a new version beside the old one, which readers see until the new
        one is complete; a write that fails leaves the table as it was. Of the versions that
        this object wrote, the newest two stay; frames that read an older one end with it.
        """
        if not partition_by:
            children, _ = self._children(name)
            last = max([int(c[len(_VERSION):]) for c in children if c.startswith(_VERSION)], default=0)
            version = f"{self.root}/{name}/{_VERSION}{last + 1:08d}"
            df.write.parquet(version)
            written = self._written.setdefault(name, [])
            written.append(version)
            while len(written) > 2:
                self._remove(written.pop(0))
            return
        # A table that does not exist yet cannot be read by ``df``.
        fresh_table = not self.exists(name)
        stable = df if checkpointed_input or fresh_table else checkpointed(df, eager=True)
        (self._balanced(stable, partition_by).write.mode("overwrite").partitionBy(*partition_by)
         .option("partitionOverwriteMode", "dynamic").parquet(self.path(name)))

    def create_if_absent(self, name: str, schema: T.StructType,
                         partition_by: Sequence[str] = ()) -> bool:
        """Create an empty table with ``schema``; return whether it was created."""
        if self.exists(name):
            return False
        self.replace(self.spark.createDataFrame([], schema), name, partition_by)
        return True
