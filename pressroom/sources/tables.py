"""Declared schemas of the curation tables and their parquet readers.

Each table is one parquet dataset named after it inside a base folder. Reads
are plain ``spark.read.parquet`` so Catalyst can prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _TS, _B = T.StringType(), T.TimestampType(), T.BooleanType()
_VEC = T.ArrayType(T.FloatType())


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in cols])


SCHEMAS: dict[str, T.StructType] = {
    "feed_registry": _schema(
        ("source_name", _S), ("rss_url", _S), ("rss_active", _B), ("listed_at", _TS)
    ),
    "source_tiers": _schema(("source_name", _S), ("tier", T.DoubleType())),
    "sieve_terms": _schema(("term", _S), ("list", _S)),
    "feed_fetches": _schema(
        ("fetch_id", T.LongType()), ("source_name", _S), ("fetched_at", _TS), ("xml", _S)
    ),
    "raw_news": _schema(
        ("news_id", _S),
        ("status", _S),
        ("qa_flags", _S),
        ("_segue", _B),
        ("source_name", _S),
        ("source_url", _S),
        ("image_url", _S),
        ("headline_original", _S),
        ("summary_original", _S),
        ("raw_content", _S),
        ("primary_tag", _S),
        ("published_source_at", _TS),
        ("collected_at", _TS),
        ("created_at", _TS),
        ("updated_at", _TS),
        ("relevance_score", T.DecimalType(5, 2)),
    ),
    "llm_responses": _schema(
        ("response_id", T.LongType()),
        ("news_id", _S),
        ("stage", _S),
        ("model", _S),
        ("attempt", T.IntegerType()),
        ("received_at", _TS),
        ("response", _S),
    ),
    "item_embeddings": _schema(("news_id", _S), ("embedding", _VEC), ("embedded_at", _TS)),
    "published_news": _schema(
        ("news_id", _S),
        ("headline_final", _S),
        ("summary_short", _S),
        ("summary_full", _S),
        ("slug", _S),
        ("file_path", _S),
        ("source_url", _S),
        ("image_url", _S),
        ("source_name", _S),
        ("category", _S),
        ("publication_status", _S),
        ("published_at", _TS),
        ("expired_at", _TS),
        ("embedding", _VEC),
        ("created_at", _TS),
        ("updated_at", _TS),
    ),
    "expired_news": _schema(
        ("news_id", _S),
        ("headline_final", _S),
        ("summary_short", _S),
        ("slug", _S),
        ("file_path", _S),
        ("source_url", _S),
        ("source_name", _S),
        ("category", _S),
        ("published_at", _TS),
        ("expired_at", _TS),
    ),
    "sitemap_urls": _schema(
        ("news_id", _S),
        ("url", _S),
        ("slug", _S),
        ("category", _S),
        ("status", _S),
        ("is_indexable", _B),
        ("published_at", _TS),
        ("expires_at", _TS),
        ("lastmod", _TS),
        ("sitemap_included_at", _TS),
        ("search_console_submitted_at", _TS),
        ("created_at", _TS),
        ("updated_at", _TS),
    ),
    "sitemap_log": _schema(
        ("id", T.LongType()),
        ("run_type", _S),
        ("ran_at", _TS),
        ("url_count", T.IntegerType()),
        ("xml_hash", _S),
        ("robots_hash", _S),
        ("committed", _B),
        ("gsc_submitted_at", _TS),
        ("divergence_count", T.IntegerType()),
        ("error_message", _S),
    ),
    "fetched_pages": _schema(
        ("url", _S), ("http_status", T.IntegerType()), ("fetched_at", _TS), ("html", _S)
    ),
    "dedup_questions": _schema(
        ("response_id", T.LongType()), ("news_id", _S), ("dup_news_id", _S), ("asked_at", _TS)
    ),
    "publish_attempts": _schema(
        ("attempt_id", T.LongType()),
        ("news_id", _S),
        ("run_at", _TS),
        ("headline_final", _S),
        ("slug", _S),
        ("source_url", _S),
        ("category", _S),
    ),
    "reject_reviews": _schema(
        ("review_id", T.LongType()), ("news_id", _S), ("decision", _S), ("reviewed_at", _TS)
    ),
}

SCHEMAS["raw_news_changes"] = T.StructType(
    _schema(
        ("change_id", T.LongType()),
        ("run_at", _TS),
        ("step", T.IntegerType()),
        ("op", _S),
        ("news_id", _S),
        ("set_columns", T.ArrayType(_S)),
    ).fields
    + [f for f in SCHEMAS["raw_news"].fields if f.name != "news_id"]
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """Path pattern for a streaming read: a glob, so a single-file table works too."""
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One curation table from ``base_dir``, columns in declared order."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*[f.name for f in SCHEMAS[name].fields])


class Tables:
    """Lazy access to the tables of one folder, read once per job."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def replace(self, name: str, df: DataFrame) -> None:
        """Use ``df`` as the current state of ``name`` for the rest of the job."""
        self._cache[name] = df
