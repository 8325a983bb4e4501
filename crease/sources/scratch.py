"""Intermediate tables of a running job, kept where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from crease.sources.store import storage_root


class Scratch:
    """A new folder under the session's shared storage for one job's intermediate tables.

    Storing a table cuts its lineage: later steps read Parquet files instead of
    repeating the work, a lost executor loses nothing, and the planner sees real sizes.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{storage_root(spark).rstrip('/')}/scratch-{uuid.uuid4().hex}"
        self._paths: dict[int, str] = {}

    def folder(self, name: str) -> str:
        """A path for files that a job writes itself."""
        return f"{self.root}/{name}-{uuid.uuid4().hex}"

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return it read back."""
        path = self.folder("table")
        df.write.option("compression", "zstd").parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(stored)] = path
        return stored

    def store_bucketed(self, df: DataFrame, column: str, buckets: int) -> DataFrame:
        """As ``store``, with rows dealt into ``buckets`` by a hash of ``column``: a later join
        or grouping on it, over as many partitions, reads them without another shuffle. The
        catalog knows the table only until it is read back."""
        name = f"scratch_{uuid.uuid4().hex}"
        (df.write.option("compression", "zstd").option("path", self.folder("table"))
         .bucketBy(buckets, column).sortBy(column).saveAsTable(name))
        stored = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")
        return stored

    def clear(self) -> None:
        """Delete everything this object wrote, once nothing reads it any more."""
        root = self.spark._jvm.org.apache.hadoop.fs.Path(self.root)
        root.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(root, True)

    def drop(self, stored: DataFrame) -> None:
        """Delete a table that ``store`` of this object wrote and nothing reads any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(stored)))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
