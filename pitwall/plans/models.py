"""Staging and mart models: typed results and window bars, best finishes, the price-change mart.

The mart answers the project's question: for every team, race and sponsor
ticker, the last close before the race and the first close after it (both
inside the race's business-day window), the change in percent and the team's
best finish.  It is built in two equivalent ways:

* :func:`ticker_variation` straight from the landed inputs, with the team's
  best finish carried on each price request so the as-of aggregate is the
  last wide step;
* :func:`ticker_variation_from_staging` from the two staging tables, as the
  warehouse rebuild does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.functions import dates
from pitwall.functions.expressions import price_change_pct
from pitwall.operators.asof import AFTER, BEFORE, asof_sides, rank_side, split_sides
from pitwall.operators.window_join import window_join
from pitwall.plans import ingest
from pitwall.plans.warehouse import materialize
from pitwall.sources import payloads, prices, sponsors
from pitwall.sources.tables import Inputs

MART_COLUMNS = schemas.column_names(schemas.TICKER_VARIATION)
REQUEST_KEYS = ingest.REQUEST_KEYS


# ------------------------------------------------------------------ staging


def _typed_results(raw_results: DataFrame) -> DataFrame:
    return raw_results.select(
        "series",
        dates.parse_int("season").alias("season"),
        dates.parse_int("round").alias("round"),
        "race_name",
        dates.parse_iso_date("date").alias("race_date"),
        "driver",
        "constructor",
        dates.parse_int("position").alias("position"),
        F.col("season").alias("raw_season"),
        F.col("round").alias("raw_round"),
        F.col("date").alias("raw_date"),
        F.col("position").alias("raw_position"),
    )


def _failed_column() -> F.Column:
    return (
        F.when(F.col("season").isNull(), F.lit("season"))
        .when(F.col("round").isNull(), F.lit("round"))
        .when(F.col("race_date").isNull(), F.lit("date"))
        .when(F.col("position").isNull(), F.lit("position"))
    )


def stg_race_results(raw_results: DataFrame) -> DataFrame:
    """Typed results: integer season, round and position, a real race date.

    Surrounding spaces are ignored in the casts.  Rows where a cast fails (or
    the position is NULL, e.g. ``'NC'``) are left out; see
    :func:`stg_race_results_rejects`.  Repeated rows are kept.
    """
    typed = _typed_results(raw_results)
    return typed.where(_failed_column().isNull()).select(*schemas.column_names(schemas.STG_RACE_RESULTS))


def stg_race_results_rejects(raw_results: DataFrame) -> DataFrame:
    """Raw result rows that staging sets aside, with the first column whose cast failed."""
    typed = _typed_results(raw_results).withColumn("failed_column", _failed_column())
    return typed.where(F.col("failed_column").isNotNull()).select(
        "series",
        F.col("raw_season").alias("season"),
        F.col("raw_round").alias("round"),
        "race_name",
        F.col("raw_date").alias("date"),
        "driver",
        "constructor",
        F.col("raw_position").alias("position"),
        "failed_column",
    )


def stg_ticker_data(raw_ticker_data: DataFrame) -> DataFrame:
    """Typed and renamed window bars; no filter and no de-duplication."""
    return raw_ticker_data.select(
        "ticker",
        "constructor",
        F.to_date("race_date").alias("race_date"),
        F.col("date").alias("ticker_date"),
        "currency",
        F.col("open").alias("ticker_open"),
        F.col("close").alias("ticker_close"),
        "high",
        "low",
        "volume",
    )


def best_position(stg_results: DataFrame) -> DataFrame:
    """A team's smallest position in each race, one row per (series, season, round, constructor)."""
    return stg_results.groupBy("series", "season", "round", "constructor").agg(
        F.max("race_name").alias("race_name"),
        F.max("race_date").alias("race_date"),
        F.min("position").alias("best_position"),
    )


# ------------------------------------------------------------------ as-of sides of a request


def split_before_after(window_rows: DataFrame) -> DataFrame:
    """Window bars labelled ``before`` / ``after`` the race; race-day bars are left out."""
    return split_sides(window_rows, event_date="race_date", obs_date="trading_date").select(
        "series", "season", "round", "constructor", "race_date", "ticker", "trading_date", "close", "side"
    )


def rank_before(window_rows: DataFrame) -> DataFrame:
    """Pre-race bars of each request numbered from the newest (``rn = 1``)."""
    rows = split_before_after(window_rows).where(F.col("side") == BEFORE)
    ranked = rank_side(rows, keys=REQUEST_KEYS, obs_date="trading_date", newest_first=True)
    return ranked.select(*REQUEST_KEYS, "trading_date", "close", "rn")


def rank_after(window_rows: DataFrame) -> DataFrame:
    """Post-race bars of each request numbered from the oldest (``rn = 1``)."""
    rows = split_before_after(window_rows).where(F.col("side") == AFTER)
    ranked = rank_side(rows, keys=REQUEST_KEYS, obs_date="trading_date", newest_first=False)
    return ranked.select(*REQUEST_KEYS, "trading_date", "close", "rn")


def _sides(window_rows: DataFrame, keys: list[str]) -> DataFrame:
    return asof_sides(window_rows, keys=keys, event_date="race_date", obs_date="trading_date", value="close")


def asof_close_before(window_rows: DataFrame) -> DataFrame:
    """Per request with a pre-race bar in its window: the latest such date and its close."""
    sides = _sides(window_rows, [*REQUEST_KEYS, "race_date"])
    return sides.where(F.col("before_date").isNotNull()).select(*REQUEST_KEYS, "before_date", "before_close")


def asof_close_after(window_rows: DataFrame) -> DataFrame:
    """Per request with a post-race bar in its window: the earliest such date and its close."""
    sides = _sides(window_rows, [*REQUEST_KEYS, "race_date"])
    return sides.where(F.col("after_date").isNotNull()).select(*REQUEST_KEYS, "after_date", "after_close")


def price_changes(window_rows: DataFrame) -> DataFrame:
    """Per request with both sides: the two closes and the change in percent."""
    sides = _sides(window_rows, [*REQUEST_KEYS, "race_date"])
    return sides.where(F.col("before_date").isNotNull() & F.col("after_date").isNotNull()).select(
        *REQUEST_KEYS,
        "before_close",
        "after_close",
        price_change_pct("before_close", "after_close").alias("price_change_pct"),
    )


def _mart(sides: DataFrame) -> DataFrame:
    both = sides.where(F.col("before_date").isNotNull() & F.col("after_date").isNotNull())
    return both.withColumn("price_change_pct", price_change_pct("before_close", "after_close")).select(*MART_COLUMNS)


def event_time_profile(window_rows: DataFrame) -> DataFrame:
    """Mean sponsor return around the race, by business-day offset.

    For every request with a usable pre-race close (its last close before
    the race, non-NULL and non-zero), each window bar's return against that
    close is ``(close / before_close - 1) * 100``.  Returns are pooled over all
    requests per offset from the race (``-1`` the last weekday before it,
    ``+1`` the first after it, ``0`` the race day): ``n_bars`` bars,
    ``n_valued`` with a close, and their mean.  Offsets number at most 17, and
    the mean is aggregated partially before the shuffle.

    The pre-race close reaches each bar through a window over its request
    (at most 17 bars, so no partition grows with the data) rather than a
    join back to a per-request aggregate, which would run the window join
    twice.
    """
    request = Window.partitionBy(*REQUEST_KEYS, "race_date")
    before_day = F.when(F.col("trading_date") < F.col("race_date"), F.col("trading_date"))
    rows = (
        window_rows.withColumn("before_date", F.max(before_day).over(request))
        .withColumn("before_close", F.max_by(F.col("close"), before_day).over(request))
        .where(F.col("before_date").isNotNull() & (F.col("before_close") != 0))
    )
    ret = (F.try_divide(F.col("close"), F.col("before_close")) - 1) * 100
    return (
        rows.select(dates.business_day_offset("trading_date", "race_date").alias("offset"), ret.alias("ret"))
        .groupBy("offset")
        .agg(
            F.count(F.lit(1)).alias("n_bars"),
            F.count("ret").alias("n_valued"),
            F.avg("ret").alias("avg_return_pct"),
        )
    )


# ------------------------------------------------------------------ the mart


def results_from_payloads(race_payloads: DataFrame) -> DataFrame:
    """Raw result rows (``flatten_results``) of the latest valid results responses."""
    return ingest.flatten_results(payloads.scan_results(payloads.latest_payloads(race_payloads)))


def ticker_variation_from_results(
    raw_results: DataFrame, team_names: DataFrame, sponsor_links: DataFrame, deduped_bars: DataFrame
) -> DataFrame:
    """The mart from raw result rows, sponsors and de-duplicated bars.

    Each team's best finish is computed first (collapsing its drivers), then
    expanded to the team's tickers; the requests carry race name and best
    finish, so after the window join a single aggregate per request yields
    both as-of sides and the mart row.
    """
    return _mart(request_sides(raw_results, team_names, sponsor_links, deduped_bars))


def request_sides(
    raw_results: DataFrame, team_names: DataFrame, sponsor_links: DataFrame, deduped_bars: DataFrame
) -> DataFrame:
    """Per price request: race name, best finish and both as-of sides (dates and closes)."""
    best = best_position(stg_race_results(raw_results))
    sponsors = ingest.team_sponsors(team_names, sponsor_links).select("constructor", "ticker")
    requests = best.join(sponsors, on="constructor", how="inner")
    bars = deduped_bars.select("ticker", "trading_date", "close")
    rows = window_join(requests, bars, key="ticker", event_date="race_date", bar_date="trading_date")
    keys = [*REQUEST_KEYS, "race_name", "race_date", "best_position"]
    return _sides(rows, keys)


def ticker_variation(inputs: Inputs) -> DataFrame:
    """The price-change mart over every round with results."""
    return ticker_variation_from_results(
        results_from_payloads(inputs.race_payloads),
        inputs.team_names,
        inputs.sponsor_links,
        prices.dedupe_price_bars(inputs.price_bars),
    )


def ticker_variation_from_staging(stg_results: DataFrame, stg_ticker: DataFrame) -> DataFrame:
    """The mart from the two staging tables only.

    The as-of sides are taken per (ticker, constructor, race_date) of the
    staged window bars and joined to the team's best finish in that race.
    """
    bars = stg_ticker.select(
        "ticker", "constructor", "race_date", F.col("ticker_date").alias("trading_date"), F.col("ticker_close").alias("close")
    )
    sides = _sides(bars, ["ticker", "constructor", "race_date"])
    best = best_position(stg_results)
    return _mart(sides.join(best, on=["constructor", "race_date"], how="inner"))


# ------------------------------------------------------------------ market-adjusted change

ABNORMAL_COLUMNS = [
    "series",
    "season",
    "constructor",
    "round",
    "race_name",
    "race_date",
    "ticker",
    "currency",
    "before_date",
    "after_date",
    "price_change_pct",
    "n_peers",
    "benchmark_change_pct",
    "abnormal_change_pct",
]
_SPAN = ["currency", "before_date", "after_date"]


def market_adjusted_changes(sides: DataFrame, deduped_bars: DataFrame, currencies: DataFrame) -> DataFrame:
    """Each mart row's change net of the same-currency market over the same two trading days.

    The benchmark of a row is the equal-weighted mean change, from its
    ``before_date`` close to its ``after_date`` close, of every *other* listed
    ticker quoted in its currency that has a usable close (non-NULL, and
    non-zero at the start) on both days.  ``n_peers`` counts those tickers;
    with none, the benchmark and the abnormal change are NULL and the row is
    kept.  Rows are the mart's rows, one per request with both sides.

    No ticker is paired with its peers: the changes of all tickers are summed
    and counted once per (currency, before_date, after_date) span, with a
    partial aggregate before the shuffle, and each row subtracts its own
    change (from its own two closes) from its span's totals.  The mart rows
    are stored once (Parquet below the shared checkpoint folder) because two
    branches read them.  The spans number at most the requests,
    and the bar join is an equi-join on (currency, trading day), so a
    currency that holds most tickers is still spread over its days.
    """
    rows = sides.where(F.col("before_date").isNotNull() & F.col("after_date").isNotNull())
    rows = rows.withColumn("price_change_pct", price_change_pct("before_close", "after_close"))
    # Both the spans and the final join read the rows; a stored copy keeps
    # the window join and as-of aggregate behind them from running twice.
    rows = materialize(rows.join(currencies.select("ticker", "currency"), on="ticker", how="left"))
    spans = rows.where(F.col("currency").isNotNull()).select(*_SPAN).distinct()
    # Only the days that a span starts or ends on are needed; the optimizer moves this below the de-duplication.
    days = spans.select(F.explode(F.array("before_date", "after_date")).alias("trading_date")).distinct()
    closes = deduped_bars.select("ticker", "trading_date", "close").join(days, on="trading_date", how="left_semi").join(
        currencies.where(F.col("currency").isNotNull()).select("ticker", "currency"), on="ticker", how="inner"
    )
    start = closes.select(
        "currency", "ticker", F.col("trading_date").alias("before_date"), F.col("close").alias("_c0")
    ).join(spans, on=["currency", "before_date"], how="inner")
    end = closes.select(
        "currency", "ticker", F.col("trading_date").alias("after_date"), F.col("close").alias("_c1")
    )
    change = F.try_divide(F.col("_c1") - F.col("_c0"), F.col("_c0"))
    changes = (
        start.join(end, on=["currency", "ticker", "after_date"], how="inner")
        .select(*_SPAN, "ticker", change.alias("_ret"))
        .where(F.col("_ret").isNotNull())
    )
    totals = changes.groupBy(*_SPAN).agg(F.sum("_ret").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    # A row's own closes are its ticker's closes on the span's two days, so
    # its own term in the totals (counted only with a known currency) is the
    # same expression over them.
    own = F.when(
        F.col("currency").isNotNull(),
        F.try_divide(F.col("after_close") - F.col("before_close"), F.col("before_close")),
    )
    joined = rows.join(totals, on=_SPAN, how="left").withColumn("_own", own)
    n_peers = F.coalesce(F.col("_n"), F.lit(0)) - F.when(F.col("_own").isNotNull(), 1).otherwise(0)
    peer_sum = F.col("_sum") - F.coalesce(F.col("_own"), F.lit(0.0))
    benchmark = F.when(F.col("n_peers") > 0, peer_sum / F.col("n_peers") * 100)
    return (
        joined.withColumn("n_peers", n_peers.cast("long"))
        .withColumn("benchmark_change_pct", benchmark)
        .withColumn("abnormal_change_pct", F.col("price_change_pct") - F.col("benchmark_change_pct"))
        .select(*ABNORMAL_COLUMNS)
    )


def abnormal_returns(inputs: Inputs) -> DataFrame:
    """:func:`market_adjusted_changes` of every round with results."""
    deduped = prices.dedupe_price_bars(inputs.price_bars)
    sides = request_sides(
        results_from_payloads(inputs.race_payloads), inputs.team_names, inputs.sponsor_links, deduped
    )
    return market_adjusted_changes(sides, deduped, ingest.currency_lookup(sponsors.scan_sponsors(inputs.sponsor_links)))
