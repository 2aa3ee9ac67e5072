"""Past editions replayed under the present rules."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.config import Settings
from pressroom.functions.times import instant, wall_clock
from pressroom.operators.dedup import latest_vectors
from pressroom.operators.publish import edition_order, past_contenders, with_source_tier
from pressroom.operators.ranking import top_k_per_group
from pressroom.operators.sizing import restrict_to
from pressroom.operators.stories import window_span
from pressroom.operators.walk import first_alike, first_come, in_order
from pressroom.sources.store import materialize


def first_run_since(at: Column, settings: Settings) -> Column:
    """The first edition run at or after an instant: Monday to Friday, at the edition hour."""
    start = F.make_dt_interval(hours=F.lit(settings.edition_hour))
    # the first day that begins at or after the instant, counted from the edition hour
    latest = F.make_dt_interval(days=F.lit(1), secs=F.lit(-0.000001))
    day = F.to_date(wall_clock(at, settings.edition_zone) - start + latest)
    to_monday = F.when(F.dayofweek(day) == 7, 2).when(F.dayofweek(day) == 1, 1).otherwise(0)
    return instant(F.date_add(day, to_monday).cast("timestamp_ntz") + start, settings.edition_zone)


def edition_backtest(raw: DataFrame, item_embeddings: DataFrame, tiers: DataFrame, published: DataFrame,
                     settings: Settings, checkpoint=materialize) -> DataFrame:
    """What every past run would choose, each avoiding what the runs of the dedup window before it chose.

    An item competes in the first run after it came in. A run drops the
    items that match a better one of its own or a recent choice, and takes the
    best of the rest. Items below the gate can neither win nor displace
    others, so they are left out from the start.

    A run only depends on earlier ones. All runs therefore choose at once,
    again and again, each time avoiding the last choices of the others, until
    nothing changes: after n rounds at least the first n runs are settled, and
    in practice as many rounds do as stories return in a row.
    """
    items = with_source_tier(past_contenders(raw, settings), tiers).select(
        "news_id", "relevance_score", "tier", "created_at", "headline_original",
        first_run_since(F.col("created_at"), settings).alias("run_at"),
    )
    items = checkpoint(items.join(latest_vectors(restrict_to(item_embeddings, items)), "news_id", "left"))
    span = window_span(settings)
    order = [F.col("run_at"), -F.col("relevance_score"), F.col("created_at"), F.col("news_id")]
    told = in_order(items, "headline_original", order, F.col("run_at"), checkpoint=checkpoint)
    repeated = checkpoint(first_come(told, settings, 0, checkpoint))
    left = items.join(repeated, "news_id", "left_anti")
    told = checkpoint(told.join(repeated, "news_id", "left_anti"))

    def run_before(item: pd.DataFrame, other: pd.DataFrame) -> np.ndarray:
        apart = np.subtract.outer(item["time"].to_numpy(), other["time"].to_numpy())
        return (apart > 0) & (apart <= span)

    left = left.drop("headline_original", "embedding")

    def choose(candidates: DataFrame) -> DataFrame:
        return checkpoint(top_k_per_group(candidates, ["run_at"], edition_order(), settings.top_k))

    chosen = choose(left)
    while True:
        returning = first_alike(told, told.join(chosen, "news_id", "left_semi"), settings, run_before)
        again = choose(left.join(told.join(returning, "pos").select("news_id"), "news_id", "left_anti"))
        # a run that changes its mind either takes an item it did not take before or takes fewer
        same = again.join(chosen, "news_id", "left_semi").count()
        if same == again.count() == chosen.count():
            break
        chosen = again
    known = published.select("news_id", F.lit(True).alias("known")).distinct()
    return chosen.join(known, "news_id", "left").select(
        "run_at", F.col("rank").cast("int").alias("rank"), "news_id", "relevance_score",
        F.coalesce("known", F.lit(False)).alias("was_published"),
    )
