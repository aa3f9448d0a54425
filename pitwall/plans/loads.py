"""Warehouse loads: full reload, incremental and look-back loads, appends, upserts, model builds.

Order of work in every load:

1. read and validate the inputs, and set aside unusable responses and rows
   (quarantine tables) without stopping;
2. compute the new raw rows and materialize them, so nothing is overwritten
   before every input has been read;
3. write window bars before results: the high-water mark is read from the
   results table, so it only moves past a round once its bars are stored;
4. rebuild staging, then the mart from staging only, and check the mart's
   grain before it is served.

Every write replaces whole partitions, so rerunning a load or resuming it
after a stop gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.functions import dates
from pitwall.plans import ingest, models, quality
from pitwall.plans.warehouse import (
    MISSING_PRICE_WINDOWS,
    PAYLOAD_QUARANTINE,
    RAW_RACE_RESULTS,
    RAW_RESULT_SOURCES,
    RAW_TICKER_DATA,
    ROUNDS_IN_PROGRESS,
    STG_RACE_RESULTS,
    STG_RACE_RESULTS_REJECTS,
    STG_TICKER_DATA,
    TICKER_VARIATION,
    UNKNOWN_CONSTRUCTORS,
    Warehouse,
    is_empty,
    matching,
    materialize,
    removes_stages,
    within_bounds,
)
from pitwall.sources import payloads, prices, sponsors
from pitwall.sources.tables import Inputs

RAW_RESULT_COLUMNS = schemas.column_names(schemas.RAW_RACE_RESULTS)
ROUND_KEYS = ["series", "season", "round"]


@dataclass(frozen=True)
class Responses:
    """The responses as validated and the latest valid one of every resource, each stored once for a load."""

    validated: DataFrame
    latest: DataFrame


def read_responses(inputs: Inputs) -> Responses:
    """Validate the landed responses in one pass; all later steps of a load read the stored outcome."""
    validated = materialize(payloads.with_validation(inputs.race_payloads))
    return Responses(validated, materialize(payloads.latest_valid(validated)))


class GrainError(RuntimeError):
    """The mart holds a key more than once and must not be published."""


def check_inputs(inputs: Inputs) -> None:
    """Fail before any write when an input lacks a column the loads read."""
    expected = {
        "race_payloads": (inputs.race_payloads, schemas.RACE_PAYLOADS),
        "team_names": (inputs.team_names, schemas.TEAM_NAMES),
        "sponsor_links": (inputs.sponsor_links, schemas.SPONSOR_LINKS),
        "price_bars": (inputs.price_bars, schemas.PRICE_BARS),
    }
    for name, (df, schema) in expected.items():
        missing = [f.name for f in schema.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"input {name} lacks columns {missing}")
    sponsors.check_sponsor_header(inputs.sponsor_links.columns)


# ------------------------------------------------------------------ shared steps


def _typed_round(raw_results: DataFrame) -> DataFrame:
    return raw_results.withColumn("_season", dates.parse_int("season")).withColumn("_round", dates.parse_int("round"))


def results_of_rounds(raw_results: DataFrame, rounds: DataFrame) -> DataFrame:
    """Raw result rows of the given (series, season, round) rounds, compared as integers."""
    wanted = rounds.select("series", F.col("season").alias("_season"), F.col("round").alias("_round")).distinct()
    return (
        _typed_round(raw_results)
        .join(wanted, on=["series", "_season", "_round"], how="left_semi")
        .select(*RAW_RESULT_COLUMNS)
    )


def completed_results(raw_results: DataFrame, calendar: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Raw result rows of rounds at most the latest completed round of their season."""
    done = ingest.latest_completed_round(calendar, as_of).select(
        "series", F.col("season").alias("_season"), "last_completed"
    )
    return (
        _typed_round(raw_results)
        .join(done, on=["series", "_season"], how="inner")
        .where(F.col("_round") <= F.col("last_completed"))
        .select(*RAW_RESULT_COLUMNS)
    )


def window_bars_for(raw_results: DataFrame, inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Raw window-bar rows and the missing-window report of the given result rows.

    The scan of the bars is limited to the days around the races.  The bars are
    de-duplicated and joined to the price requests once; both results are read from
    that stored join, so neither depends on the inputs any more.
    """
    sponsor_rows = sponsors.scan_sponsors(inputs.sponsor_links)
    pairs = materialize(ingest.race_team_pairs(raw_results))
    requests = ingest.sponsor_fanout(pairs, ingest.team_sponsors(inputs.team_names, sponsor_rows))
    deduped = prices.dedupe_price_bars(ingest.bars_near_races(inputs.price_bars, pairs))
    windows = materialize(ingest.windows_with_bars(requests, deduped))
    currencies = materialize(ingest.currency_lookup(sponsor_rows))
    return ingest.raw_ticker_rows(windows, currencies), materialize(ingest.missing_from_windows(windows, inputs.team_names))


def _write_quarantine(wh: Warehouse, inputs: Inputs, responses: Responses, raw_results: DataFrame) -> None:
    wh.replace(PAYLOAD_QUARANTINE, payloads.rejected(responses.validated))
    wh.replace(UNKNOWN_CONSTRUCTORS, quality.unknown_constructor_check(raw_results, inputs.team_names))


def _check_grain(mart: DataFrame) -> None:
    """Raise :class:`GrainError` when mart rows that are about to be stored share a key."""
    if not is_empty(quality.duplicate_grain_check(mart)):
        raise GrainError("ticker_variation holds duplicate (constructor, season, race_name, ticker) keys")


def materialize_models(wh: Warehouse) -> DataFrame:
    """Build staging, then the mart from staging only; store all three and read the mart back.

    The mart is checked for duplicate keys before it is stored; a duplicate
    raises :class:`GrainError` and leaves the earlier mart.  The three tables are registered as
    temporary views under their own names.
    """
    raw_results = wh.read(RAW_RACE_RESULTS, schemas.RAW_RACE_RESULTS)
    raw_ticker = wh.read(RAW_TICKER_DATA, schemas.RAW_TICKER_DATA)
    wh.replace(STG_RACE_RESULTS, models.stg_race_results(raw_results))
    wh.replace(STG_RACE_RESULTS_REJECTS, models.stg_race_results_rejects(raw_results))
    wh.replace(STG_TICKER_DATA, models.stg_ticker_data(raw_ticker))
    mart = models.ticker_variation_from_staging(
        wh.read(STG_RACE_RESULTS, schemas.STG_RACE_RESULTS), wh.read(STG_TICKER_DATA, schemas.STG_TICKER_DATA)
    )
    mart = materialize(mart)
    _check_grain(mart)
    wh.replace(TICKER_VARIATION, mart)
    stored = wh.read(TICKER_VARIATION, schemas.TICKER_VARIATION)
    wh.register_views([STG_RACE_RESULTS, STG_TICKER_DATA, TICKER_VARIATION])
    return stored


def refresh_models(wh: Warehouse, rounds: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Rebuild the staging and mart rows of the given rounds only; return the whole mart.

    ``rounds`` holds integer (series, season, round) keys, ``days`` further race
    dates whose staged bars changed (those a race was moved from).  A round's mart
    rows depend only on its own staged results and on the staged window bars
    of its race date, so replacing exactly those partitions gives the same
    tables as a full rebuild while an incremental load touches data in
    proportion to what it loaded, not to the history.  Duplicate keys can
    only arise within a team's season, so the grain check reads the
    refreshed seasons only.
    """
    rounds = materialize(rounds.select(*ROUND_KEYS).distinct())
    raw_results = wh.read(RAW_RACE_RESULTS, schemas.RAW_RACE_RESULTS)
    round_rows = results_of_rounds(raw_results, rounds)
    stg_results = models.stg_race_results(round_rows)
    wh.merge(STG_RACE_RESULTS, stg_results, rounds, keys=ROUND_KEYS)
    race_dates = materialize(
        round_rows.select(dates.parse_iso_date("date").alias("race_date")).where(F.col("race_date").isNotNull()).distinct()
    )
    if days is not None:
        race_dates = materialize(race_dates.unionByName(days.select("race_date")).distinct())
    raw_ticker = wh.read(RAW_TICKER_DATA, schemas.RAW_TICKER_DATA)
    iso_dates = race_dates.select(dates.iso_date("race_date").alias("race_date"))
    day_rows = within_bounds(raw_ticker, iso_dates).join(iso_dates, on="race_date", how="left_semi")
    wh.merge(STG_TICKER_DATA, models.stg_ticker_data(day_rows), race_dates, keys=["race_date"])
    seasons = rounds.select("series", "season").distinct()
    stg_round = within_bounds(wh.read(STG_RACE_RESULTS, schemas.STG_RACE_RESULTS), seasons).join(rounds, on=ROUND_KEYS, how="left_semi")
    stg_days = within_bounds(wh.read(STG_TICKER_DATA, schemas.STG_TICKER_DATA), race_dates).join(race_dates, on="race_date", how="left_semi")
    mart = materialize(models.ticker_variation_from_staging(stg_round, stg_days))
    others = within_bounds(wh.read(TICKER_VARIATION, schemas.TICKER_VARIATION), seasons).join(seasons, on=["series", "season"], how="left_semi")
    _check_grain(others.join(rounds, on=ROUND_KEYS, how="left_anti").select(*mart.columns).unionByName(mart))
    wh.merge(TICKER_VARIATION, mart, rounds, keys=ROUND_KEYS)
    wh.replace(STG_RACE_RESULTS_REJECTS, models.stg_race_results_rejects(raw_results))
    stored = wh.read(TICKER_VARIATION, schemas.TICKER_VARIATION)
    wh.register_views([STG_RACE_RESULTS, STG_TICKER_DATA, TICKER_VARIATION])
    return stored


def _empty_mart(wh: Warehouse) -> DataFrame:
    return wh.spark.createDataFrame([], schemas.TICKER_VARIATION)


# ------------------------------------------------------------------ loads


def write_replace(
    wh: Warehouse, inputs: Inputs, raw_results: DataFrame | None = None, responses: Responses | None = None
) -> DataFrame:
    """Replace both raw tables in full; return ``raw_race_results`` read back.

    ``raw_results`` defaults to every flattened result row, ``responses`` to those
    of ``inputs``, read anew.  Both new tables
    are materialized before either is overwritten.
    """
    check_inputs(inputs)
    responses = responses or read_responses(inputs)
    if raw_results is None:
        raw_results = ingest.flatten_results(payloads.scan_results(responses.latest))
    results = materialize(raw_results.select(*RAW_RESULT_COLUMNS))
    ticker_rows, missing = window_bars_for(results, inputs)
    wh.replace(RAW_TICKER_DATA, ticker_rows)
    wh.replace(RAW_RACE_RESULTS, results)
    wh.replace(MISSING_PRICE_WINDOWS, missing)
    _write_quarantine(wh, inputs, responses, results)
    return wh.read(RAW_RACE_RESULTS, schemas.RAW_RACE_RESULTS)


def append_rounds(wh: Warehouse, inputs: Inputs, new_results: DataFrame, rounds: DataFrame | None = None) -> DataFrame:
    """Append result rows by round, with their window bars; return the race dates touched.

    Replaced are the stored rows of the new rows' rounds and of ``rounds`` (integer
    keys), so a round that has lost rows or all of them loses them here too, and
    the bars and missing windows of both the stored and the new race dates and
    teams.  Results are written last: until then a resumed run finds what they
    were.  Rerunning the same append leaves all tables unchanged.
    """
    results = materialize(new_results.select(*RAW_RESULT_COLUMNS))
    replaced = results.select(*ROUND_KEYS)
    if rounds is not None:
        replaced = replaced.unionByName(rounds.select("series", *[F.col(c).cast("string").alias(c) for c in ("season", "round")]))
    replaced = materialize(replaced.distinct())
    stored = wh.read_or_none(RAW_RACE_RESULTS, schemas.RAW_RACE_RESULTS)
    touched = results if stored is None else results.unionByName(matching(stored, replaced, "left_semi").select(*results.columns))
    pairs = materialize(ingest.race_team_pairs(touched).select("race_date", "constructor").distinct())
    ticker_rows, missing = window_bars_for(results, inputs)
    request_keys = pairs.select(dates.iso_date("race_date").alias("race_date"), "constructor")
    wh.merge(RAW_TICKER_DATA, ticker_rows, request_keys, keys=["race_date", "constructor"])
    windows = pairs.join(inputs.team_names.select(F.col("constructor_id").alias("constructor"), "constructor_name"), on="constructor").select(
        F.col("constructor_name").alias("constructor"),
        dates.iso_date(dates.window_start("race_date")).alias("start_date"),
        dates.iso_date(dates.window_end("race_date")).alias("end_date"),
    )
    wh.merge(MISSING_PRICE_WINDOWS, missing, windows, keys=["constructor", "start_date", "end_date"])
    wh.merge(RAW_RACE_RESULTS, results, replaced, keys=ROUND_KEYS)
    return pairs.select("race_date").distinct()


@removes_stages
def full_reload(wh: Warehouse, inputs: Inputs, as_of: dt.date | str | None = None) -> DataFrame:
    """Reload every completed round, replace the raw tables and rebuild the models.

    A round is completed when it is at most the latest round of its season
    run by ``as_of``; results of later rounds are not loaded even if they
    landed.  Returns the rebuilt mart.
    """
    check_inputs(inputs)
    responses = read_responses(inputs)
    calendar = payloads.scan_calendar(responses.latest)
    results = completed_results(ingest.flatten_results(payloads.scan_results(responses.latest)), calendar, as_of)
    every_round = wh.spark.createDataFrame([(None, None, None)], "series string, season int, round int")
    wh.replace(ROUNDS_IN_PROGRESS, every_round)
    write_replace(wh, inputs, results, responses)
    mart = materialize_models(wh)
    wh.replace(ROUNDS_IN_PROGRESS, every_round.limit(0))
    return mart


def _load_rounds(
    wh: Warehouse, inputs: Inputs, responses: Responses, rounds: DataFrame, as_of: dt.date | str | None
) -> DataFrame:
    """Load ``rounds`` and those that a stopped load left unfinished; return the mart.

    The rounds are noted before any table changes and crossed off once the mart
    is stored.  A load that finds such a note rebuilds all models.  A full reload
    notes a single row without a round: if it was stopped, all is loaded anew.
    """
    unfinished = wh.read_or_none(ROUNDS_IN_PROGRESS)
    resumed = unfinished is not None and not is_empty(unfinished)
    if resumed and not is_empty(unfinished.where(F.col("round").isNull())):
        return full_reload(wh, inputs, as_of)
    if resumed:
        rounds = rounds.unionByName(unfinished.select(*ROUND_KEYS))
    rounds = materialize(rounds.distinct())
    new_results = materialize(results_of_rounds(ingest.flatten_results(payloads.scan_results(responses.latest)), rounds))
    stored = wh.read_or_none(RAW_RACE_RESULTS, schemas.RAW_RACE_RESULTS)
    if not resumed and is_empty(new_results) and (stored is None or is_empty(results_of_rounds(stored, rounds))):
        if wh.exists(TICKER_VARIATION):
            return wh.read(TICKER_VARIATION, schemas.TICKER_VARIATION)
        return _empty_mart(wh) if stored is None else materialize_models(wh)
    wh.replace(ROUNDS_IN_PROGRESS, rounds)
    models_existed = wh.exists(TICKER_VARIATION)
    days = append_rounds(wh, inputs, new_results, rounds)
    _write_quarantine(wh, inputs, responses, wh.read(RAW_RACE_RESULTS, schemas.RAW_RACE_RESULTS))
    mart = refresh_models(wh, rounds, days) if models_existed and not resumed else materialize_models(wh)
    wh.replace(ROUNDS_IN_PROGRESS, rounds.limit(0))
    return mart


@removes_stages
def incremental_load(wh: Warehouse, inputs: Inputs, as_of: dt.date | str | None = None) -> DataFrame:
    """Load the rounds completed since the last load, append them and rebuild the models.

    Per (series, season) the pending rounds lie above the highest loaded
    round (0 when the raw table is missing) and at most the latest completed
    one.  With no pending round nothing is written.
    """
    check_inputs(inputs)
    responses = read_responses(inputs)
    calendar = materialize(payloads.scan_calendar(responses.latest))
    marks = ingest.high_water_mark(wh.read_or_none(RAW_RACE_RESULTS, schemas.RAW_RACE_RESULTS), calendar)
    pending = ingest.pending_rounds(calendar, marks, ingest.latest_completed_round(calendar, as_of))
    return _load_rounds(wh, inputs, responses, materialize(pending.select(*ROUND_KEYS)), as_of)


def recent_loaded_rounds(raw_results: DataFrame | None, lookback: int) -> DataFrame | None:
    """The ``lookback`` highest loaded rounds of every (series, season)."""
    if raw_results is None or lookback <= 0:
        return None
    loaded = (
        raw_results.select(
            "series", dates.parse_int("season").alias("season"), dates.parse_int("round").alias("round")
        )
        .where(F.col("season").isNotNull() & F.col("round").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("series", "season").orderBy(F.col("round").desc())
    return loaded.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= lookback).select(*ROUND_KEYS)


@removes_stages
def reload_recent_rounds(
    wh: Warehouse, inputs: Inputs, as_of: dt.date | str | None = None, lookback: int = 1
) -> DataFrame:
    """Incremental load that also reloads the last ``lookback`` loaded rounds of each season.

    Reloaded rounds replace their stored raw rows in full, taking in
    post-race bars and revised results that landed after the first load.
    ``lookback = 0`` is :func:`incremental_load`.
    """
    if lookback < 0:
        raise ValueError("lookback must be >= 0")
    check_inputs(inputs)
    responses = read_responses(inputs)
    calendar = materialize(payloads.scan_calendar(responses.latest))
    raw = wh.read_or_none(RAW_RACE_RESULTS, schemas.RAW_RACE_RESULTS)
    marks = ingest.high_water_mark(raw, calendar)
    rounds = ingest.pending_rounds(calendar, marks, ingest.latest_completed_round(calendar, as_of)).select(*ROUND_KEYS)
    recent = recent_loaded_rounds(raw, lookback)
    if recent is not None:
        rounds = rounds.unionByName(recent).distinct()
    return _load_rounds(wh, inputs, responses, materialize(rounds), as_of)


# ------------------------------------------------------------------ upsert of results responses


def merge_results_responses(wh: Warehouse, responses: DataFrame) -> DataFrame:
    """Merge a batch of landed responses into ``raw_race_results``; return the rounds replaced.

    Each valid results response replaces all stored rows of its round with
    its flattened rows, unless the stored round came from a later response
    (greater ``fetched_at``, then greater ``response_id``).  Invalid
    responses change nothing; merging a response again changes nothing.
    The source response of every stored round is kept in a side table.
    """
    latest = payloads.latest_payloads(responses).where(
        (F.col("endpoint") == "results") & F.col("round").isNotNull()
    )
    sources = latest.select(*ROUND_KEYS, "response_id", "fetched_at")
    stored = wh.read_or_none(RAW_RESULT_SOURCES)
    if stored is not None:
        prior = stored.select(
            *ROUND_KEYS, F.col("response_id").alias("_rid"), F.col("fetched_at").alias("_fat")
        )
        # An equal response is merged again, so that a batch replayed after a stop reports its rounds.
        newer = F.struct("fetched_at", "response_id") >= F.struct("_fat", "_rid")
        sources = (
            sources.join(prior, on=ROUND_KEYS, how="left")
            .where(F.col("_rid").isNull() | newer)
            .select(*ROUND_KEYS, "response_id", "fetched_at")
        )
    sources = materialize(sources)
    winners = latest.join(sources.select("response_id"), on="response_id", how="left_semi")
    rows = ingest.flatten_results(payloads.scan_results(winners))
    replaced = sources.select(
        "series", F.col("season").cast("string").alias("season"), F.col("round").cast("string").alias("round")
    )
    wh.merge(RAW_RACE_RESULTS, rows, replaced, keys=ROUND_KEYS)
    wh.merge(RAW_RESULT_SOURCES, sources, sources, keys=ROUND_KEYS)
    return sources.select(*ROUND_KEYS)


def upsert_race_results(wh: Warehouse, responses: DataFrame) -> DataFrame:
    """Merge a batch of landed responses, a round at a time; return ``raw_race_results``.

    The final table equals the flattened latest valid results whatever the
    batch split and order (see :func:`merge_results_responses`).
    """
    merge_results_responses(wh, responses)
    return wh.read(RAW_RACE_RESULTS, schemas.RAW_RACE_RESULTS)
