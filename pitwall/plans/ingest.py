"""Ingest plans: from the chosen responses, sponsors and bars to raw table rows.

Everything the original loop did row by row (flatten each race, look up each
team, request each ticker's window) is a join or an aggregate here:

* results are unnested with ``explode``;
* a team with several drivers is priced once (``race_team_pairs``);
* team ids resolve to display names through ``team_names`` and then to sponsor
  tickers through the sponsor list, both small dimension tables that Spark
  broadcasts only when its size estimate is under the broadcast threshold;
* each price request becomes a range join with the de-duplicated bars
  (``operators.window_join``), and requests without any bar are reported
  instead of dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import dates
from pitwall.functions.expressions import constructor_label
from pitwall.operators.window_join import window_coverage, window_join, window_left_join
from pitwall.sources import prices

REQUEST_KEYS = ["series", "season", "round", "constructor", "ticker"]


def _as_date(value: dt.date | str | None) -> dt.date:
    if value is None:
        return dt.date.today()
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


# ------------------------------------------------------------------ results


def flatten_results(scanned_results: DataFrame) -> DataFrame:
    """One raw row per driver per race, all strings, nothing cast or filtered.

    Columns are those of ``raw_race_results`` with ``series`` first; a race
    without results gives no row and repeated entries give repeated rows.
    """
    return scanned_results.select(
        "series", "season", "round", "race_name", "date", F.explode("results").alias("r")
    ).select(
        "series",
        "season",
        "round",
        "race_name",
        "date",
        F.col("r.driver_id").alias("driver"),
        F.col("r.constructor_id").alias("constructor"),
        F.col("r.position").alias("position"),
    )


def race_team_pairs(raw_results: DataFrame) -> DataFrame:
    """Distinct (series, season, round, race_date, constructor) of the raw results.

    Unknown team ids and unusable positions are kept; rows whose season,
    round or date do not parse are not.
    """
    typed = raw_results.select(
        "series",
        dates.parse_int("season").alias("season"),
        dates.parse_int("round").alias("round"),
        dates.parse_iso_date("date").alias("race_date"),
        "constructor",
    )
    return typed.where(
        F.col("season").isNotNull() & F.col("round").isNotNull() & F.col("race_date").isNotNull()
    ).distinct()


def resolve_constructor(raw_results: DataFrame, team_names: DataFrame) -> DataFrame:
    """Each distinct team id of the results with its display name (NULL when unknown)."""
    ids = raw_results.select("constructor").distinct()
    names = team_names.select(F.col("constructor_id").alias("constructor"), "constructor_name")
    return ids.join(names, on="constructor", how="left")


def constructor_labels(raw_results: DataFrame, team_names: DataFrame) -> DataFrame:
    """Each distinct team id of the results with a label: its name, else the id."""
    resolved = resolve_constructor(raw_results, team_names)
    return resolved.select("constructor", constructor_label("constructor", "constructor_name").alias("label"))


# ------------------------------------------------------------------ calendar and load state


def completed_races(calendar: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Calendar races run by ``as_of`` (the day itself included; default today)."""
    day = _as_date(as_of)
    return calendar.where(F.col("race_date") <= F.lit(day)).select(
        "series", "season", "round", "race_name", "race_date"
    )


def latest_completed_round(calendar: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per (series, season) of the calendar: the greatest round run by ``as_of``, else 0."""
    day = _as_date(as_of)
    done = F.when(F.col("race_date") <= F.lit(day), F.col("round"))
    return calendar.groupBy("series", "season").agg(F.coalesce(F.max(done), F.lit(0)).alias("last_completed"))


def high_water_mark(raw_results: DataFrame | None, calendar: DataFrame) -> DataFrame:
    """Per (series, season) of the calendar: the highest round loaded, as an integer, else 0.

    ``raw_results`` is ``None`` when the raw table does not exist yet.
    """
    seasons = calendar.select("series", "season").distinct()
    if raw_results is None:
        return seasons.withColumn("last_loaded", F.lit(0))
    loaded = (
        raw_results.select(
            "series",
            dates.parse_int("season").alias("season"),
            dates.parse_int("round").alias("round"),
        )
        .groupBy("series", "season")
        .agg(F.max("round").alias("last_loaded"))
    )
    return seasons.join(loaded, on=["series", "season"], how="left").select(
        "series", "season", F.coalesce(F.col("last_loaded"), F.lit(0)).alias("last_loaded")
    )


def pending_rounds(calendar: DataFrame, marks: DataFrame, completed: DataFrame) -> DataFrame:
    """Calendar rounds above the loaded mark and at most the latest completed round.

    ``marks`` comes from :func:`high_water_mark`, ``completed`` from
    :func:`latest_completed_round`.  No row means there is nothing to load.
    """
    bounds = marks.join(completed, on=["series", "season"], how="inner")
    return (
        calendar.join(bounds, on=["series", "season"], how="inner")
        .where((F.col("round") > F.col("last_loaded")) & (F.col("round") <= F.col("last_completed")))
        .select("series", "season", "round", "race_name", "race_date")
    )


# ------------------------------------------------------------------ sponsors and requests


def team_sponsors(team_names: DataFrame, sponsor_links: DataFrame) -> DataFrame:
    """Each team's distinct quote tickers, matched on its exact display name.

    Case, spaces and accents all count; a ticker listed under two brands for
    one team counts once.
    """
    teams = team_names.select(F.col("constructor_id").alias("constructor"), "constructor_name")
    links = sponsor_links.select(F.col("constructor").alias("constructor_name"), F.col("quote_ticker").alias("ticker"))
    return teams.join(links, on="constructor_name", how="inner").select(
        "constructor", "constructor_name", "ticker"
    ).distinct()


def sponsor_fanout(pairs: DataFrame, sponsors: DataFrame) -> DataFrame:
    """Price requests: each race and team pair expanded to the team's tickers.

    Pairs of unknown ids and teams without sponsors give no request.
    """
    return (
        pairs.join(sponsors.select("constructor", "ticker"), on="constructor", how="inner")
        .select("series", "season", "round", "race_date", "constructor", "ticker")
        .distinct()
    )


def currency_lookup(sponsor_links: DataFrame) -> DataFrame:
    """One currency per quote ticker: the smallest non-NULL one in binary order."""
    return sponsor_links.groupBy(F.col("quote_ticker").alias("ticker")).agg(F.min("currency").alias("currency"))


def business_day_window(calendar: DataFrame) -> DataFrame:
    """The price window ``[start_date, end_date)`` of each distinct race date."""
    return (
        calendar.select("race_date")
        .distinct()
        .select(
            "race_date",
            dates.window_start("race_date").alias("start_date"),
            dates.window_end("race_date").alias("end_date"),
        )
    )


# ------------------------------------------------------------------ window bars


def _bars(deduped: DataFrame) -> DataFrame:
    return deduped.select("ticker", "trading_date", "open", "high", "low", "close", "volume")


def bars_near_races(bars: DataFrame, races: DataFrame) -> DataFrame:
    """The landed bars from the first window's start to the last window's end of ``races``.

    The bounds are literals on the bars' instant, so a load of one round skips the
    files and row groups of other times.  Without races there are no bars.
    """
    first, last = races.agg(F.min(dates.window_start("race_date")), F.max(dates.window_end("race_date"))).first()
    if first is None:
        return bars.limit(0)
    return prices.landed_between(bars, first, last)


def event_window_join(requests: DataFrame, deduped: DataFrame) -> DataFrame:
    """Each request with every bar of its ticker inside its race's window (race day included)."""
    joined = window_join(requests, _bars(deduped), key="ticker", event_date="race_date", bar_date="trading_date")
    return joined.select(
        "series", "season", "round", "constructor", "race_date", "ticker",
        "trading_date", "open", "high", "low", "close", "volume",
    )


def missing_price_windows(requests: DataFrame, team_names: DataFrame, deduped: DataFrame) -> DataFrame:
    """Requests with no bar at all in their window, as a report.

    Columns: ticker, the team's display name, and the window bounds as
    ``yyyy-MM-dd`` strings.  A request with bars on one side only is not
    missing.
    """
    coverage = window_coverage(
        requests,
        deduped.select("ticker", "trading_date"),
        key="ticker",
        event_date="race_date",
        bar_date="trading_date",
        event_keys=["series", "season", "round", "race_date", "constructor", "ticker"],
    )
    return _missing_report(coverage.where(F.col("n_bars") == 0), team_names)


def _missing_report(requests: DataFrame, team_names: DataFrame) -> DataFrame:
    names = team_names.select(F.col("constructor_id").alias("constructor"), "constructor_name")
    return (
        requests.join(names, on="constructor", how="inner")
        .select(
            "ticker",
            F.col("constructor_name").alias("constructor"),
            dates.iso_date(dates.window_start("race_date")).alias("start_date"),
            dates.iso_date(dates.window_end("race_date")).alias("end_date"),
        )
        .distinct()
    )


def windows_with_bars(requests: DataFrame, deduped: DataFrame) -> DataFrame:
    """Each request with every bar in its window, and requests without any once, with a NULL ``trading_date``.

    One join serves both :func:`raw_ticker_rows` and :func:`missing_from_windows`.
    """
    return window_left_join(requests, _bars(deduped), key="ticker", event_date="race_date", bar_date="trading_date")


def missing_from_windows(windows: DataFrame, team_names: DataFrame) -> DataFrame:
    """:func:`missing_price_windows` from :func:`windows_with_bars`."""
    return _missing_report(windows.where(F.col("trading_date").isNull()), team_names)


def flatten_prices(requests: DataFrame, deduped: DataFrame, currencies: DataFrame) -> DataFrame:
    """Rows of ``raw_ticker_data``: each request's window bars tagged with team, race date and currency."""
    return raw_ticker_rows(event_window_join(requests, deduped), currencies)


def raw_ticker_rows(windows: DataFrame, currencies: DataFrame) -> DataFrame:
    """Rows of ``raw_ticker_data`` from requests joined with their bars; those without a bar give none."""
    return windows.where(F.col("trading_date").isNotNull()).join(currencies, on="ticker", how="left").select(
        "ticker",
        "constructor",
        dates.iso_date("race_date").alias("race_date"),
        F.col("trading_date").alias("date"),
        "currency",
        "open",
        "close",
        "high",
        "low",
        "volume",
    )
