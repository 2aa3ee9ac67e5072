"""What every job needs: the tables of a folder, the settings and a snapshot writer."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pressroom.config import Settings
from pressroom.operators.lifecycle import patch_by_id
from pressroom.sources.store import SnapshotWriter, ensure_checkpoint_dir, ship_package
from pressroom.sources.tables import SCHEMAS, Tables, read_table
from pressroom.sources.versions import TableVersions


class JobContext:
    """One run over the tables of a folder.

    With ``versions``, the run sees the tables as earlier runs left them, and
    :meth:`publish` shows what it wrote to later ones.
    """

    def __init__(self, spark: SparkSession, base_dir: str, settings: Settings | None = None,
                 versions: TableVersions | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.settings = settings or Settings.from_spark(spark)
        self.tables = Tables(spark, base_dir)
        self.versions = versions
        self.written: list[tuple[str, bool, str]] = []
        ensure_checkpoint_dir(spark)
        ship_package(spark)
        if versions:
            for name, state in versions.tables(lambda name: read_table(spark, base_dir, name)).items():
                self.tables.replace(name, state)

    @cached_property
    def writer(self) -> SnapshotWriter:
        return SnapshotWriter(self.spark)

    def checkpoint(self, df: DataFrame) -> DataFrame:
        """Reliable checkpoint in the shared folder; cuts lineage of iterative plans."""
        return df.checkpoint(eager=True)

    def commit(self, table: str, df: DataFrame) -> DataFrame:
        """Writes the new state of ``table`` and uses it for the rest of the job."""
        written = self._write(table, table, df)
        self.tables.replace(table, written)
        return written

    def _write(self, table: str, folder: str, df: DataFrame) -> DataFrame:
        written = self.writer.write(folder, df)
        if table in SCHEMAS:
            self.written.append((table, folder == table, self.writer.latest_path(folder)))
        return written

    def publish(self) -> None:
        """Makes everything this run wrote the current state, all tables at once."""
        if self.versions and self.written:
            self.versions.switch(self.written)
            self.written = []

    def commit_changes(self, table: str, changed: DataFrame) -> DataFrame:
        """Writes only the rows of ``table`` this run added or changed, keyed by news_id.

        The change set lands under ``<table>_changes``; the rest of the job
        sees the table with those rows replaced. Cost follows the change,
        not the table: a large history is never rewritten by a run, and
        :func:`pressroom.plans.maintenance.compact` folds change sets into
        a new base when convenient.
        """
        written = self._write(table, f"{table}_changes", changed)
        self.tables.replace(table, patch_by_id(getattr(self.tables, table), written))
        return written

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Writes only the rows this run adds to ``table``, as a change set; the rest of the job sees them."""
        written = self._write(table, f"{table}_changes", rows)
        self.tables.replace(table, getattr(self.tables, table).unionByName(written))
        return written
