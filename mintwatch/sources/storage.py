"""Where jobs write, and how.

Jobs write plain Parquet tables under the shared folder that the cluster names in
``spark.checkpoint.dir``, which every executor and the driver can reach. Nothing is
written to a machine-local temporary folder.

* A batch run makes a new folder and keeps its tables there (:class:`RunTables`).
  It can write a table or single partitions again, and thereby only replaces files of
  its own. Folders of earlier runs stay until someone removes them.
* A stream goes on in the folder where it stopped, so it only adds rows
  (:func:`append`), marked with their micro-batch. A batch that is repeated after a stop
  adds equal rows again, and readers count each key of a batch once.

Partitioned writes first rebalance rows by the partition columns (the
``REBALANCE`` hint). Each output partition is then written by few tasks
instead of every input task writing a small file into every partition, and
adaptive execution splits a partition value that holds a large share of the
rows across several tasks and merges small ones, so one hot chain-day does
not become a single straggling writer.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class StorageError(RuntimeError):
    """No shared location is configured."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        root = os.path.dirname(current) if current else None
    if not root:
        raise StorageError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD/DataFrame checkpoints at the shared folder when nothing else is set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(shared_root(spark), "mintwatch-checkpoints"))


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "mintwatch-runs", job, uuid.uuid4().hex)


class RunTables:
    """Parquet tables of one run, in a new folder that nothing else has written to."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None, reopen: bool = True) -> DataFrame | None:
        """Make ``df`` the whole table ``name`` and return it as stored.

        Opening a table lists all its partition folders. With ``reopen`` off, nothing is listed or returned.
        """
        self._write(df, name, partition_by or [], "static")
        return self._stored(df, name) if reopen else None

    def replace_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> DataFrame:
        """Write ``df`` in place of the partitions that it has rows for; the others stay. Returns the whole table."""
        self._write(df, name, partition_by, "dynamic")
        return self._stored(df, name)

    def _write(self, df: DataFrame, name: str, partition_by: list[str], mode: str) -> None:
        spread = df.hint("rebalance", *partition_by) if partition_by else df
        spread.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(*partition_by).parquet(self.path(name))

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        return self.spark.read.schema(df.schema).parquet(self.path(name))


def append(df: DataFrame, path: str, batch: str | int) -> None:
    """Add the rows of one batch to the table at ``path``."""
    df.write.mode("append").parquet(f"{path}/batch={batch}")


def appended(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """``batch`` and the rows of every batch, each of its ``keys`` once; empty if no batch came yet."""
    with_batch = T.StructType([*schema.fields, T.StructField("batch", T.StringType())])
    if not _exists(spark, path):
        return spark.createDataFrame([], with_batch)
    return spark.read.schema(with_batch).parquet(path).dropDuplicates(["batch", *keys])


def newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Of the rows that numbered batches appended, the one of the last batch for each of ``keys``."""
    columns = [c for c in rows.columns if c != "batch"]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), F.col("batch").cast("long")).alias("_row")).select("_row.*")


def _exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)
