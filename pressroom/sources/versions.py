"""Which files make up each table, version by version.

A run writes whole tables or only changed rows to new files, and then one small
manifest that lists the files of every table. Readers go by the latest
manifest, so all tables of a run switch together or not at all: the manifest is
a single file, which the writer's commit moves into place as a whole.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MANIFEST = "table string, position int, is_base boolean, path string"
_RUN = r"run=([^/]+)/v=(\d+)/"

# Tables whose rows are not told apart by news_id.
KEYS = {"sitemap_log": "id"}


def latest_changes(changes: DataFrame, columns: list[str], key: str) -> DataFrame:
    """The last change of every key. ``changes`` carries the file path of each row in ``_path``.

    Runs are ordered by their time-ordered ids, then by version inside a run.
    The last row per key is a grouped maximum, combined before the shuffle.
    """
    order = F.struct(F.regexp_extract("_path", _RUN, 1), F.regexp_extract("_path", _RUN, 2).cast("int"))
    others = [c for c in columns if c != key]
    last = changes.groupBy(key).agg(F.max(F.struct(order.alias("order"), *others)).alias("last"))
    return last.select(key, *(F.col(f"last.{c}").alias(c) for c in others)).select(*columns)


def current_state(base: DataFrame, changes: DataFrame, key: str = "news_id") -> DataFrame:
    """``base`` with every changed key replaced by its latest change.

    Only the changes are grouped; the base is read once and filtered by their keys.
    """
    last = latest_changes(changes, base.columns, key)
    return base.join(changes.select(key), key, "left_anti").select(*base.columns).unionByName(last)


class TableVersions:
    """The state of a set of tables under ``root``, which all runs on it share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _latest(self) -> tuple[int, dict[str, list[tuple[bool, str]]]]:
        """The number of the latest manifest, and the files of every table it lists, oldest first."""
        try:
            found = self.spark.read.schema(f"{_MANIFEST}, version int").parquet(f"{self.root}/manifest")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        last = found.agg(F.max("version")).first()[0] or 0
        files: dict[str, list[tuple[bool, str]]] = {}
        for row in found.where(F.col("version") == last).orderBy("table", "position").collect():
            files.setdefault(row.table, []).append((row.is_base, row.path))
        return last, files

    def changed_tables(self) -> list[str]:
        return list(self._latest()[1])

    def tables(self, original) -> dict[str, DataFrame]:
        """The current state of every table that some run changed; ``original(name)`` gives it as first stored."""
        out = {}
        for table, files in self._latest()[1].items():
            base = self.spark.read.parquet(files[0][1]) if files[0][0] else original(table)
            changes = [path for is_base, path in files if not is_base]
            if changes:
                read = self.spark.read.parquet(*changes).select("*", F.col("_metadata.file_path").alias("_path"))
                base = current_state(base, read, KEYS.get(table, "news_id"))
            out[table] = base
        return out

    def switch(self, written: list[tuple[str, bool, str]]) -> int:
        """Makes the written files current: (table, whether it is the whole table, path), in the order of writing.

        Of two runs that switch at the same time, the second one fails.
        """
        version, files = self._latest()
        for table, is_base, path in written:
            files[table] = ([] if is_base else files.get(table, [])) + [(is_base, path)]
        rows = [(t, i, is_base, path) for t, parts in files.items() for i, (is_base, path) in enumerate(parts)]
        manifest = self.spark.createDataFrame(rows, _MANIFEST).coalesce(1)
        manifest.write.mode("errorifexists").parquet(f"{self.root}/manifest/version={version + 1}")
        return version + 1
