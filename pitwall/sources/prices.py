"""Daily price bars: exchange-local trading days and one bar per ticker and day.

Bars land once per price request that covered them, so overlapping windows,
tickers shared by several teams, reruns and re-fetches repeat the same
(ticker, trading day) many times, sometimes with re-adjusted prices.  The
de-duplicated table keeps the most recently fetched version of each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import dates
from pitwall.functions.expressions import nan_to_null
from pitwall.operators.latest import latest_by_key

PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]
DEDUPED_COLUMNS = ["ticker", "trading_date", *PRICE_COLUMNS, "fetched_at"]


def with_trading_date(bars: DataFrame) -> DataFrame:
    """Add ``trading_date``: the calendar date of ``ts`` in the exchange zone ``tz``."""
    return bars.withColumn("trading_date", dates.local_date("ts", "tz"))


def trading_date(bars: DataFrame) -> DataFrame:
    """Each landed bar (repeats kept) with its exchange-local trading day."""
    return with_trading_date(bars).select("ticker", "ts", "tz", "trading_date")


def clean_bars(bars: DataFrame) -> DataFrame:
    """Bars with their trading day and NaN prices or volumes turned into NULL."""
    out = with_trading_date(bars)
    for c in PRICE_COLUMNS:
        out = out.withColumn(c, nan_to_null(c))
    return out


def dedupe_price_bars(bars: DataFrame) -> DataFrame:
    """One bar per (ticker, trading_date): the most recently fetched version.

    Ties on ``fetched_at`` go to the greatest (close, open, high, low, volume)
    with NULL lowest, so the choice never depends on row order.  Values are
    copied as delivered.
    """
    picked = latest_by_key(
        clean_bars(bars),
        keys=["ticker", "trading_date"],
        order=["fetched_at", "close", "open", "high", "low", "volume"],
        payload=[*PRICE_COLUMNS, "fetched_at"],
    )
    return picked.select(*DEDUPED_COLUMNS)


def _day(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def scan_prices(deduped: DataFrame, ticker: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Bars of one ticker (exact, case-sensitive) with ``start <= trading_date < end``."""
    start_d, end_d = _day(start), _day(end)
    return deduped.where(
        (F.col("ticker") == F.lit(ticker))
        & (F.col("trading_date") >= F.lit(start_d))
        & (F.col("trading_date") < F.lit(end_d))
    ).select("ticker", "trading_date", *PRICE_COLUMNS)


def landed_between(bars: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The landed bars that can have a trading day in ``[start, end)``, and few others.

    A bar's trading day is within a day of its UTC instant (zone offsets lie
    within -12 and +14 hours), so rows outside ``[start - 1 day, end + 1 day)``
    cannot fall in the range.  That bound is pushed down to the Parquet scan;
    every version of a trading day in the range passes it, so a later
    de-duplication stays exact.
    """
    lo = dt.datetime.combine(start - dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    return bars.where((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)))


def scan_landed_prices(bars: DataFrame, ticker: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """:func:`scan_prices` over landed bars, de-duplicating only the rows it needs."""
    start_d, end_d = _day(start), _day(end)
    near = landed_between(bars.where(F.col("ticker") == F.lit(ticker)), start_d, end_d)
    return scan_prices(dedupe_price_bars(near), ticker, start_d, end_d)
