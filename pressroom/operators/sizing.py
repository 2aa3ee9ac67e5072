"""Cut tables down to the rows at hand before costly work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def restrict_to(df: DataFrame, keys: DataFrame, key: str = "news_id") -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``keys``, before any costly work on them.

    Adaptive execution broadcasts the keys where their size in bytes allows.
    """
    return df.join(keys.select(key).distinct(), key, "left_semi")
