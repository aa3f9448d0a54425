"""Range join of events with the bars of their series inside a business-day window.

Spark has no range-join strategy, and a join on the series key alone with a
``BETWEEN`` filter would pair every event of a hot series with every bar of
it.  Instead each event is expanded to the calendar days of its window (at
most 17 for the default -5/+6 business days) and equi-joined on
``(key, day)``.  The join key then spreads even the busiest series over its
trading days, the bar side keeps the hash partitioning it got from
de-duplication on the same two columns, and adaptive execution can still
split a skewed partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import dates

_DAY = "__window_day"
_PERIOD, _START, _END = "__window_period", "__window_start", "__window_end"

#: Days of a period, and the most days a default window has after the day it starts on.
_PERIOD_DAYS = 28
_REACH = 16


def _expand(events: DataFrame, event_date: str, days_before: int, days_after: int) -> DataFrame:
    return events.withColumn(_DAY, F.explode(dates.window_days(event_date, days_before, days_after)))


def window_join(
    events: DataFrame,
    bars: DataFrame,
    *,
    key: str,
    event_date: str,
    bar_date: str,
    days_before: int = dates.DAYS_BEFORE,
    days_after: int = dates.DAYS_AFTER,
) -> DataFrame:
    """Inner join: one row per event and bar of its ``key`` dated inside its window.

    Output columns are the event's, then the bar's (its ``key`` not repeated).
    Bars outside ``[start, end)`` are never joined, whatever range they were
    delivered with.
    """
    expanded = _expand(events, event_date, days_before, days_after)
    bar_cols = [c for c in bars.columns if c != key]
    right = bars.withColumnRenamed(bar_date, _DAY)
    joined = expanded.join(right, on=[key, _DAY], how="inner")
    return joined.withColumn(bar_date, F.col(_DAY)).select(*events.columns, *bar_cols)


def window_left_join(events: DataFrame, bars: DataFrame, *, key: str, event_date: str, bar_date: str) -> DataFrame:
    """:func:`window_join` over the default window that keeps events without any bar, with NULL in the bar's columns.

    For joins of many events: an event is not expanded.  It goes to the period of 28
    days that its window starts in, and a bar to its own period and, in that one's
    first days, to the one before it, so both meet exactly once.  A key has at
    most 44 days in a period, however long its history is.
    """
    left = events.withColumns({_START: dates.window_start(event_date), _END: dates.window_end(event_date)})
    left = left.withColumn(_PERIOD, F.floor(F.unix_date(_START) / _PERIOD_DAYS))
    own = F.floor(F.unix_date(bar_date) / _PERIOD_DAYS)
    early = F.pmod(F.unix_date(bar_date), F.lit(_PERIOD_DAYS)) < _REACH
    periods = F.when(early, F.array(own, own - 1)).otherwise(F.array(own))
    right = bars.withColumn(_PERIOD, F.explode(periods)).withColumnRenamed(key, f"__{key}").withColumnRenamed(_PERIOD, f"_{_PERIOD}")
    inside = (F.col(bar_date) >= F.col(_START)) & (F.col(bar_date) < F.col(_END))
    on = (F.col(key) == F.col(f"__{key}")) & (F.col(_PERIOD) == F.col(f"_{_PERIOD}")) & inside
    return left.join(right, on=on, how="left").select(*events.columns, *[c for c in bars.columns if c != key])


def window_coverage(
    events: DataFrame,
    bars: DataFrame,
    *,
    key: str,
    event_date: str,
    bar_date: str,
    event_keys: Sequence[str],
    days_before: int = dates.DAYS_BEFORE,
    days_after: int = dates.DAYS_AFTER,
    count_name: str = "n_bars",
) -> DataFrame:
    """Every event with the number of bars of its ``key`` inside its window.

    A left join of the expanded days followed by a partial-aggregated count
    per event, so events without any bar are kept (with ``0``) rather than
    silently lost.
    """
    expanded = _expand(events, event_date, days_before, days_after)
    right = bars.select(F.col(key), F.col(bar_date).alias(_DAY), F.lit(1).alias("__hit"))
    joined = expanded.join(right, on=[key, _DAY], how="left")
    carried = [c for c in events.columns if c not in event_keys]
    return joined.groupBy(*event_keys).agg(
        *[F.first(c).alias(c) for c in carried],
        F.count("__hit").alias(count_name),
    )
