"""Snapshots of changed tables, written to the cluster's shared checkpoint folder.

A job never overwrites a table it reads: each run writes the tables it
changes as new parquet snapshots under ``<shared>/pressroom/<table>/run=<id>``
and reads them back, which also cuts the lineage of long plans. A lost
executor only loses task attempts; Spark's commit protocol keeps a snapshot
all-or-nothing.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        # a single-machine session: its one JVM is every executor
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes ``DataFrame.checkpoint`` use the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_folder(spark)}/pressroom-checkpoints")


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into a reliable checkpoint, for plans that read it many times."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class SnapshotWriter:
    """Writes the tables a run changes as new snapshots and reads them back."""

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        self.root = (root or f"{shared_folder(spark)}/pressroom").rstrip("/")
        # time-ordered, so change sets of later runs sort after earlier ones
        self.run_id = run_id or f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
        self._versions: dict[str, int] = {}
        ensure_checkpoint_dir(spark)

    def path(self, table: str, version: int = 0) -> str:
        return f"{self.root}/{table}/run={self.run_id}/v={version}"

    def latest_path(self, table: str) -> str:
        """Where this run last wrote ``table``."""
        return self.path(table, self._versions[table])

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Writes ``df`` as the new snapshot of ``table``; returns it read back.

        A table changed twice in one run gets two versions.
        """
        version = self._versions.get(table, -1) + 1
        self._versions[table] = version
        target = self.path(table, version)
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by Python workers (model calls, pandas UDFs).

    The package is zipped once per application on the driver and added with
    ``addPyFile``, which serves it to every executor, the way code reaches the
    executors of a cluster.
    """
    if spark.conf.get("pressroom.package.shipped", "false") == "true":
        return
    import os
    import shutil

    import pressroom

    package_dir = os.path.dirname(os.path.abspath(pressroom.__file__))
    staging = tempfile.mkdtemp(prefix="pressroom-code-")
    archive = shutil.make_archive(f"{staging}/pressroom", "zip", os.path.dirname(package_dir), "pressroom")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("pressroom.package.shipped", "true")
