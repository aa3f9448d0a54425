"""Strict as-of sides of an event: the last observation before it and the first after it.

Both sides come out of one hash aggregate over the event's window rows
(``max_by`` / ``min_by`` keyed on the side's date), which plans with a
map-side partial step and shares a single scan.  Observations dated on the
event day belong to neither side.  A side exists by its date: its value is
taken even when it is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BEFORE = "before"
AFTER = "after"


def split_sides(rows: DataFrame, *, event_date: str, obs_date: str, side: str = "side") -> DataFrame:
    """Label rows ``'before'`` / ``'after'`` the event; rows on the event day are dropped."""
    label = (
        F.when(F.col(obs_date) < F.col(event_date), F.lit(BEFORE))
        .when(F.col(obs_date) > F.col(event_date), F.lit(AFTER))
    )
    return rows.withColumn(side, label).where(F.col(side).isNotNull())


def asof_sides(
    rows: DataFrame,
    *,
    keys: Sequence[str],
    event_date: str,
    obs_date: str,
    value: str,
    before_prefix: str = "before",
    after_prefix: str = "after",
) -> DataFrame:
    """Per event: ``<before>_date``/``<before>_<value>`` and ``<after>_date``/``<after>_<value>``.

    Either side is NULL (date and value) when the event has no row on it.
    ``keys`` must identify the event; the event date may be among them.
    """
    is_before = F.col(obs_date) < F.col(event_date)
    is_after = F.col(obs_date) > F.col(event_date)
    before_day = F.when(is_before, F.col(obs_date))
    after_day = F.when(is_after, F.col(obs_date))
    return rows.groupBy(*keys).agg(
        F.max(before_day).alias(f"{before_prefix}_date"),
        F.max_by(F.col(value), before_day).alias(f"{before_prefix}_{value}"),
        F.min(after_day).alias(f"{after_prefix}_date"),
        F.min_by(F.col(value), after_day).alias(f"{after_prefix}_{value}"),
    )


def rank_side(
    rows: DataFrame,
    *,
    keys: Sequence[str],
    obs_date: str,
    newest_first: bool,
    rank: str = "rn",
) -> DataFrame:
    """Number each event's rows by date, from the event outwards, starting at 1.

    Windows are partitioned by the event, and an event holds at most one
    window of bars, so no partition grows with the data.
    """
    order = F.col(obs_date).desc() if newest_first else F.col(obs_date).asc()
    return rows.withColumn(rank, F.row_number().over(Window.partitionBy(*keys).orderBy(order)))
