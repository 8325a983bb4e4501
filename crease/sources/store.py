"""Stored tables: replaced tables and insert-only kept tables.

A replaced table is rewritten in full on each run. A kept table keeps its rows between
runs and only gains rows whose key is not stored yet. Plain Parquet has no MERGE, so a
kept table is a folder of committed batches:

    <table>/batch-<seq>-<id>/part-*.parquet        committed rows
    <table>/batch-<seq>-<id>-full/part-*.parquet   committed full content
    <table>/_pending/<id>/...                      being written, invisible

Readers see the last full batch and every batch after it. A first load and a full
refresh both publish a full batch, so a refresh replaces the table atomically too;
the batches it supersedes stay on storage, unread.

A load writes its new rows into a fresh pending folder and then publishes it with one
directory rename, so readers see a load whole or not at all. Because the new rows are
found with an anti join against the committed keys, a load that is stopped and started
again either finds its batch already published (and adds nothing) or redoes it from
scratch; no row is lost or written twice. One writer per table is assumed.

Tables live under the shared folder named by ``spark.checkpoint.dir``, so they survive
the loss of any executor and are visible to every node of a cluster.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_PREFIX = "batch-"
FULL_SUFFIX = "-full"
PENDING = "_pending"


def storage_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder. When the session names none (a local
    run or a test), a private folder is created and registered as the checkpoint
    folder, so ``DataFrame.checkpoint`` and stored tables share it. On a cluster that
    folder would lie on one machine only, so a session without a shared one is an error."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not spark.sparkContext.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="crease-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


class FileSystem:
    """The few Hadoop file-system calls the store needs, so it works on any storage the
    cluster's Hadoop configuration knows (HDFS, object stores, local files)."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def is_dir(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())

    def list_dirs(self, path: str) -> list[str]:
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def mkdirs(self, path: str) -> None:
        p, fs = self._path(path)
        fs.mkdirs(p)

    def delete(self, path: str) -> None:
        """Delete a folder that the caller made."""
        p, fs = self._path(path)
        fs.delete(p, True)

    def rename(self, src: str, dst: str) -> None:
        s, fs = self._path(src)
        d, _ = self._path(dst)
        if not fs.rename(s, d):
            raise IOError(f"could not publish {src} as {dst}")


class TableStore:
    """A folder of named Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> "TableStore":
        """A new, empty store under the shared checkpoint folder."""
        return cls(spark, f"{storage_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # Replaced tables -----------------------------------------------------------------

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the whole content of a replaced table and return it read back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    # Kept tables ---------------------------------------------------------------------

    def batches(self, name: str) -> list[str]:
        """The committed batches readers see, oldest first."""
        all_batches = [d for d in self.fs.list_dirs(self.path(name)) if d.startswith(BATCH_PREFIX)]
        bases = [i for i, d in enumerate(all_batches) if d.endswith(FULL_SUFFIX)]
        return all_batches[bases[-1]:] if bases else all_batches

    def exists(self, name: str) -> bool:
        return bool(self.batches(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The committed rows of a kept table; empty with ``schema`` if none exist."""
        paths = [f"{self.path(name)}/{b}" for b in self.batches(name)]
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no committed rows")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def stage(self, name: str, rows: DataFrame) -> str:
        """Write rows into a fresh pending folder; returns it. Nothing is visible yet."""
        pending = f"{self.path(name)}/{PENDING}/{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(pending)
        return pending

    def publish(self, name: str, pending: str, full: bool = False) -> str:
        """Make a staged batch visible with one directory rename. Sequence numbers are
        the publish time in milliseconds, kept increasing even if the clock steps back."""
        existing = [d for d in self.fs.list_dirs(self.path(name)) if d.startswith(BATCH_PREFIX)]
        last = int(existing[-1][len(BATCH_PREFIX):].split("-")[0]) if existing else 0
        seq = max(int(time.time() * 1000), last + 1)
        suffix = FULL_SUFFIX if full or not existing else ""
        batch = f"{self.path(name)}/{BATCH_PREFIX}{seq:015d}-{os.path.basename(pending)}{suffix}"
        self.fs.rename(pending, batch)
        return batch

    def new_rows(self, name: str, batch: DataFrame, key: str) -> DataFrame:
        """Rows of ``batch`` whose key is not committed yet; all of them on a first load.
        Every row of a new key is kept, repeats included."""
        if not self.exists(name):
            return batch
        stored = self.read(name, batch.schema).select(key)
        return batch.join(stored, on=key, how="left_anti")

    def append_new(self, name: str, batch: DataFrame, key: str) -> DataFrame:
        """Insert-only load: stage the unseen rows, publish them, return the table."""
        return self.append(name, self.new_rows(name, batch, key))

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Stage and publish rows known to be new, and return the table."""
        self.publish(name, self.stage(name, rows))
        return self.read(name, rows.schema)

    def refresh(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a kept table's content with ``rows`` in one atomic publish."""
        pending = self.stage(name, rows)
        self.publish(name, pending, full=True)
        return self.read(name, rows.schema)
