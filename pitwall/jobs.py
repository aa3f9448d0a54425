"""Runnable jobs: one function per query, each taking a session and the folder of landed tables.

Every job reads ``race_payloads``, ``team_names``, ``sponsor_links`` and
``price_bars`` from ``folder`` (``<folder>/<name>.parquet``) and returns a lazy
DataFrame; only the warehouse loads and the streaming jobs write, and they
write below the session's ``spark.checkpoint.dir`` unless told otherwise.

Parameters such as ``as_of`` default as the dashboard and the scheduled loads
use them (today); pass them explicitly to reproduce a past state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans import audits, ingest, loads, models, quality, reports, studies
from pitwall.plans.warehouse import Warehouse
from pitwall.session import checkpoint_root, new_run_folder
from pitwall.sources import payloads, prices, sponsors
from pitwall.sources.tables import Inputs, read_inputs
from pitwall.streaming.bars import ingest_bar_stream
from pitwall.streaming.variation import run_variation_stream

DateLike = dt.date | str | None


# ------------------------------------------------------------------ shared inputs


def _inputs(spark: SparkSession, folder: str) -> Inputs:
    return read_inputs(spark, folder)


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.latest_payloads(_inputs(spark, folder).race_payloads)


def _raw_results(spark: SparkSession, folder: str) -> DataFrame:
    return models.results_from_payloads(_inputs(spark, folder).race_payloads)


def _calendar(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.scan_calendar(_latest(spark, folder))


def _deduped(spark: SparkSession, folder: str) -> DataFrame:
    return prices.dedupe_price_bars(_inputs(spark, folder).price_bars)


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    pairs = ingest.race_team_pairs(_raw_results(spark, folder))
    return ingest.sponsor_fanout(pairs, ingest.team_sponsors(inp.team_names, sponsors.scan_sponsors(inp.sponsor_links)))


def _window_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.event_window_join(_requests(spark, folder), _deduped(spark, folder))


def _raw_ticker(spark: SparkSession, folder: str) -> DataFrame:
    inp = _inputs(spark, folder)
    return ingest.flatten_prices(
        _requests(spark, folder), _deduped(spark, folder), ingest.currency_lookup(inp.sponsor_links)
    )


def _stg_ticker(spark: SparkSession, folder: str) -> DataFrame:
    return models.stg_ticker_data(_raw_ticker(spark, folder))


def _mart(spark: SparkSession, folder: str) -> DataFrame:
    return models.ticker_variation(_inputs(spark, folder))


def open_warehouse(spark: SparkSession, database: str | None = None) -> Warehouse:
    """A warehouse database; a new one below the shared checkpoint folder when none is named."""
    if database is not None:
        return Warehouse.create(spark, database)
    checkpoint_root(spark)
    location = new_run_folder(spark, "warehouse")
    name = "pitwall_" + location.rsplit("-", 1)[-1]
    return Warehouse.create(spark, name, location)


# ------------------------------------------------------------------ sources


def latest_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The latest valid landed response per API resource."""
    return _latest(spark, folder)


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses set aside as unusable, with the reason."""
    return payloads.payload_quarantine(_inputs(spark, folder).race_payloads)


def scan_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Each season's race calendar."""
    return _calendar(spark, folder)


def scan_results(spark: SparkSession, folder: str) -> DataFrame:
    """Races with their nested results, one row per race."""
    return payloads.scan_results(_latest(spark, folder))


def scan_constructors(spark: SparkSession, folder: str) -> DataFrame:
    """The teams of each season."""
    return payloads.scan_constructors(_latest(spark, folder))


def scan_sponsors(spark: SparkSession, folder: str) -> DataFrame:
    """The curated team-to-sponsor list as all-string columns."""
    return sponsors.scan_sponsors(_inputs(spark, folder).sponsor_links)


def scan_prices(spark: SparkSession, folder: str, ticker: str, start: DateLike, end: DateLike) -> DataFrame:
    """De-duplicated bars of one ticker with ``start <= trading_date < end``."""
    return prices.scan_landed_prices(_inputs(spark, folder).price_bars, ticker, start, end)


def dedupe_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One bar per ticker and exchange-local trading day."""
    return _deduped(spark, folder)


def trading_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed bar with its exchange-local trading day."""
    return prices.trading_date(_inputs(spark, folder).price_bars)


# ------------------------------------------------------------------ ingest and models


def flatten_results(spark: SparkSession, folder: str) -> DataFrame:
    """Raw result rows: one per driver per race, all strings."""
    return _raw_results(spark, folder)


def flatten_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Raw window-bar rows of every price request."""
    return _raw_ticker(spark, folder)


def stg_race_results(spark: SparkSession, folder: str) -> DataFrame:
    """Typed result rows; unusable rows set aside."""
    return models.stg_race_results(_raw_results(spark, folder))


def stg_ticker_data(spark: SparkSession, folder: str) -> DataFrame:
    """Typed and renamed window bars."""
    return _stg_ticker(spark, folder)


def completed_races(spark: SparkSession, folder: str, as_of: DateLike = None) -> DataFrame:
    """Calendar races run by ``as_of``."""
    return ingest.completed_races(_calendar(spark, folder), as_of)


def latest_completed_round(spark: SparkSession, folder: str, as_of: DateLike = None) -> DataFrame:
    """Per series and season, the last round run by ``as_of`` (0 when none)."""
    return ingest.latest_completed_round(_calendar(spark, folder), as_of)


def high_water_mark(spark: SparkSession, folder: str, raw_results: DataFrame | None) -> DataFrame:
    """Per series and season, the highest round in ``raw_results`` (``None``: no table yet)."""
    return ingest.high_water_mark(raw_results, _calendar(spark, folder))


def pending_rounds(
    spark: SparkSession, folder: str, raw_results: DataFrame | None, as_of: DateLike = None
) -> DataFrame:
    """Rounds to load next given the raw results table as it stands."""
    cal = _calendar(spark, folder)
    return ingest.pending_rounds(cal, ingest.high_water_mark(raw_results, cal), ingest.latest_completed_round(cal, as_of))


def race_team_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct race and team pairs of the raw results."""
    return ingest.race_team_pairs(_raw_results(spark, folder))


def resolve_constructor(spark: SparkSession, folder: str) -> DataFrame:
    """Each result team id with its display name (NULL when unknown)."""
    return ingest.resolve_constructor(_raw_results(spark, folder), _inputs(spark, folder).team_names)


def constructor_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each result team id with its display label, falling back to the id."""
    return ingest.constructor_labels(_raw_results(spark, folder), _inputs(spark, folder).team_names)


def team_sponsors(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's sponsor tickers, matched on the exact display name."""
    inp = _inputs(spark, folder)
    return ingest.team_sponsors(inp.team_names, sponsors.scan_sponsors(inp.sponsor_links))


def sponsor_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Price requests: race and team pairs expanded to the team's tickers."""
    return _requests(spark, folder)


def currency_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """One currency per quote ticker."""
    return ingest.currency_lookup(_inputs(spark, folder).sponsor_links)


def business_day_window(spark: SparkSession, folder: str) -> DataFrame:
    """The -5/+6 business-day window of each calendar race date."""
    return ingest.business_day_window(_calendar(spark, folder))


def event_window_join(spark: SparkSession, folder: str) -> DataFrame:
    """Price requests joined with their ticker's bars inside the race window."""
    return _window_rows(spark, folder)


def missing_price_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Price requests without any bar in their window."""
    inp = _inputs(spark, folder)
    return ingest.missing_price_windows(_requests(spark, folder), inp.team_names, _deduped(spark, folder))


def split_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Window bars labelled before or after the race."""
    return models.split_before_after(_window_rows(spark, folder))


def rank_before(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-race bars of each request numbered from the newest."""
    return models.rank_before(_window_rows(spark, folder))


def rank_after(spark: SparkSession, folder: str) -> DataFrame:
    """Post-race bars of each request numbered from the oldest."""
    return models.rank_after(_window_rows(spark, folder))


def asof_close_before(spark: SparkSession, folder: str) -> DataFrame:
    """Last close strictly before the race, within the window."""
    return models.asof_close_before(_window_rows(spark, folder))


def asof_close_after(spark: SparkSession, folder: str) -> DataFrame:
    """First close strictly after the race, within the window."""
    return models.asof_close_after(_window_rows(spark, folder))


def best_position(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's best finish in each race."""
    return models.best_position(models.stg_race_results(_raw_results(spark, folder)))


def price_change_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Change in percent from the close before to the close after, per request."""
    return models.price_changes(_window_rows(spark, folder))


def event_time_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean sponsor return against the last pre-race close, by business-day offset from the race."""
    return models.event_time_profile(_window_rows(spark, folder))


def abnormal_return(spark: SparkSession, folder: str) -> DataFrame:
    """Each sponsor's price change across the race net of its currency's other listed tickers."""
    return models.abnormal_returns(_inputs(spark, folder))


def stg_race_results_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Result rows that staging sets aside, with the column whose cast failed."""
    return models.stg_race_results_rejects(_raw_results(spark, folder))


def ticker_variation(spark: SparkSession, folder: str) -> DataFrame:
    """The price-change mart."""
    return _mart(spark, folder)


# ------------------------------------------------------------------ reports and checks


def variation_by_round(spark: SparkSession, folder: str) -> DataFrame:
    """The mart in round order."""
    return reports.variation_by_round(_mart(spark, folder))


def change_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Colour class of each mart change."""
    return reports.change_direction(_mart(spark, folder))


def variation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Detail-card metrics of every team, race and ticker."""
    return reports.variation_metrics(_mart(spark, folder))


def sponsor_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's sponsors in each race, ranked by change."""
    return reports.sponsor_leaderboard(_mart(spark, folder))


def race_avg_variation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean change per team in each race, ranked."""
    return reports.race_avg_variation(_mart(spark, folder))


def season_avg_variation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean change per team over all its mart rows, ranked."""
    return reports.season_avg_variation(_mart(spark, folder))


def avg_variation_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Mean change per team within each series and season, ranked."""
    return reports.avg_variation_by_season(_mart(spark, folder))


def list_constructors(spark: SparkSession, folder: str) -> DataFrame:
    """Team ids present in the mart, in order."""
    return reports.list_constructors(_mart(spark, folder))


def list_races(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's races per season, in round order."""
    return reports.list_races(_mart(spark, folder))


def race_date_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The date of every race a team has mart rows for."""
    return reports.race_date_lookup(_mart(spark, folder))


def list_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticker a team has mart rows for."""
    return reports.list_tickers(_mart(spark, folder))


def ticker_currency(spark: SparkSession, folder: str) -> DataFrame:
    """The currency of every ticker in the staged window bars."""
    return reports.ticker_currency(_stg_ticker(spark, folder))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every request's bars in date order."""
    return reports.price_history(_stg_ticker(spark, folder))


def history_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last trading day of every request's bars."""
    return reports.history_date_bounds(_stg_ticker(spark, folder))


def variation_by_finish(spark: SparkSession, folder: str) -> DataFrame:
    """Mean sponsor change by best finishing position."""
    return reports.variation_by_finish(_mart(spark, folder))


def result_impact_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and season, correlation of finishing position and sponsor change."""
    return reports.result_impact_correlation(_mart(spark, folder))


def duplicate_grain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Mart keys that occur more than once (none on a correct mart)."""
    return quality.duplicate_grain_check(_mart(spark, folder))


def unknown_constructor_check(spark: SparkSession, folder: str) -> DataFrame:
    """Result rows whose team id no team table knows."""
    return quality.unknown_constructor_check(_raw_results(spark, folder), _inputs(spark, folder).team_names)


def unmatched_sponsor_links(spark: SparkSession, folder: str) -> DataFrame:
    """Sponsor rows whose team display name matches no team."""
    inp = _inputs(spark, folder)
    return quality.unmatched_sponsor_links(inp.sponsor_links, inp.team_names)


def price_uniqueness_check(spark: SparkSession, folder: str) -> DataFrame:
    """Trading days delivered more than once, with their number of versions."""
    return quality.price_uniqueness_check(_inputs(spark, folder).price_bars)


# ------------------------------------------------------------------ audits


def load_reconciliation(spark: SparkSession, folder: str, as_of: DateLike = None) -> DataFrame:
    """Per completed race, what became of its result rows and price requests."""
    return audits.load_reconciliation(_inputs(spark, folder), as_of)


def price_refetch_plan(spark: SparkSession, folder: str, as_of: DateLike = None) -> DataFrame:
    """Per ticker, the date ranges of races that still lack a price change."""
    return audits.price_refetch_plan(_inputs(spark, folder), as_of or dt.date.today())


def mart_restatement(spark: SparkSession, folder: str, known_at: dt.datetime) -> DataFrame:
    """The mart rows that fetches after ``known_at`` added, removed or revised."""
    return audits.mart_restatement(_inputs(spark, folder), known_at)


def mixed_fetch_check(spark: SparkSession, folder: str) -> DataFrame:
    """Mart rows whose two closes came in different provider responses."""
    return audits.mixed_fetch_check(_inputs(spark, folder))


def finish_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, the effect of a finishing place on sponsors' prices."""
    return audits.finish_effect(_mart(spark, folder))


# ------------------------------------------------------------------ warehouse loads


def full_reload(spark: SparkSession, folder: str, as_of: DateLike = None, database: str | None = None) -> DataFrame:
    """Reload every completed round into the warehouse and return the rebuilt mart."""
    return loads.full_reload(open_warehouse(spark, database), _inputs(spark, folder), as_of)


def incremental_load(
    spark: SparkSession, folder: str, as_of: DateLike = None, database: str | None = None
) -> DataFrame:
    """Load the rounds completed since the last load and return the rebuilt mart."""
    return loads.incremental_load(open_warehouse(spark, database), _inputs(spark, folder), as_of)


def reload_recent_rounds(
    spark: SparkSession, folder: str, as_of: DateLike = None, lookback: int = 1, database: str | None = None
) -> DataFrame:
    """Incremental load that also reloads the last ``lookback`` loaded rounds."""
    return loads.reload_recent_rounds(open_warehouse(spark, database), _inputs(spark, folder), as_of, lookback)


def write_replace(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Replace both raw tables with every flattened row; return the results table."""
    return loads.write_replace(open_warehouse(spark, database), _inputs(spark, folder))


def materialize_models(
    spark: SparkSession, folder: str, database: str | None = None, as_of: DateLike = None
) -> DataFrame:
    """Rebuild staging and the mart from the warehouse's raw tables and read the mart back.

    With no raw tables yet (a new warehouse), they are first loaded by
    :func:`full_reload` at ``as_of``.
    """
    wh = open_warehouse(spark, database)
    if not wh.exists("raw_race_results"):
        loads.full_reload(wh, _inputs(spark, folder), as_of)
    return loads.materialize_models(wh)


# ------------------------------------------------------------------ streaming


def landed_files(folder: str, name: str) -> str:
    """The landed files of one table in ``folder`` (``<name>.parquet`` and later ``<name>*.parquet`` drops)."""
    return f"{folder.rstrip('/')}/{name}*.parquet"


def streaming_bar_ingest(
    spark: SparkSession,
    folder: str,
    database: str | None = None,
    checkpoint_location: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the landed bars into the de-duplicated daily bar table and return it."""
    wh = open_warehouse(spark, database)
    location = checkpoint_location or new_run_folder(spark, "bar-stream")
    return ingest_bar_stream(spark, wh, landed_files(folder, "price_bars"), location, files_per_batch)


def streaming_variation_update(
    spark: SparkSession,
    folder: str,
    database: str | None = None,
    checkpoint_location: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream landed responses and bars into the live mart and return it."""
    inp = _inputs(spark, folder)
    wh = open_warehouse(spark, database)
    location = checkpoint_location or new_run_folder(spark, "variation-stream")
    return run_variation_stream(
        spark,
        wh,
        landed_files(folder, "race_payloads"),
        landed_files(folder, "price_bars"),
        inp.team_names,
        inp.sponsor_links,
        location,
        files_per_batch,
    )


# ------------------------------------------------------------------ studies of the prices


def volume_reaction(spark: SparkSession, folder: str) -> DataFrame:
    """Sponsors' trading volume after each race against the days before it."""
    return studies.volume_reaction(_window_rows(spark, folder))


def rebased_price_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticker's daily changes and an index of them, each change on one price basis."""
    return studies.rebased_price_series(_inputs(spark, folder).price_bars)


def race_weekend_control(spark: SparkSession, folder: str) -> DataFrame:
    """Price changes over race weekends against those over other closed-market days, for each championship."""
    return studies.race_weekend_control(rebased_price_series(spark, folder), _requests(spark, folder))


def championship_track(spark: SparkSession, folder: str) -> DataFrame:
    """Championship points of every team after each round, next to its sponsors' value."""
    return studies.championship_track(payloads.scan_points(_latest(spark, folder)), ticker_variation(spark, folder))


def sponsor_list_review(spark: SparkSession, folder: str) -> DataFrame:
    """The sponsor list with the team each entry most likely means and its ticker's last bar."""
    inp = _inputs(spark, folder)
    return studies.sponsor_list_review(sponsors.scan_sponsors(inp.sponsor_links), inp.team_names, inp.price_bars, _requests(spark, folder))
