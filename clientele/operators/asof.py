"""As-of joins: the nearest event strictly before or after an anchor date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nearest_event(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    anchor_at: str,
    event_at: str,
    value: str,
    direction: str = "after",
    out: str | None = None,
) -> DataFrame:
    """Each anchor row with ``out`` = ``value`` of the nearest event of the same ``key``
    strictly after (or before) ``anchor_at``; NULL when there is none.

    Ties on the event date go to the smallest non-null ``value``.  Events are first
    reduced to one row per (key, date) with a partial aggregate, so a key with very
    many events meets its anchor as at most one row per date; the join keeps the
    inequality in its condition (a hash or sort-merge join on ``key``) and the nearest
    date is chosen with ``min_by`` / ``max_by``.  Anchors are unique on ``key``.
    """
    out = out or value
    daily = (
        events.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_k"), F.col(event_at).alias("_at"))
        .agg(F.min(value).alias("_v"))
    )
    if direction == "after":
        cond = (anchors[key] == daily["_k"]) & (daily["_at"] > anchors[anchor_at])
        pick = F.min_by
    elif direction == "before":
        cond = (anchors[key] == daily["_k"]) & (daily["_at"] < anchors[anchor_at])
        pick = F.max_by
    else:
        raise ValueError("direction must be 'after' or 'before'")
    cols = anchors.columns
    return anchors.join(daily, cond, "left").groupBy(*cols).agg(pick("_v", "_at").alias(out))
