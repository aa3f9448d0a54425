"""Audits of the price-change mart: what was lost on the way, what changed since, what to fetch again.

The mart only shows requests with a close on both sides of the race.  These
plans explain the rest and test the figures it does show:

* :func:`load_reconciliation` counts, per round, why requests have no mart row;
* :func:`price_refetch_plan` lists the date ranges to ask the provider for again;
* :func:`mart_restatement` compares the mart with what it was at an earlier time;
* :func:`mixed_fetch_check` finds changes between closes of different responses;
* :func:`finish_effect` measures what a finishing place does to the price.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import dates
from pitwall.functions.expressions import price_change_pct
from pitwall.operators.asof import asof_sides
from pitwall.operators.latest import latest_by_key
from pitwall.operators.window_join import window_join
from pitwall.plans import ingest, models
from pitwall.plans.ingest import REQUEST_KEYS
from pitwall.plans.warehouse import materialize
from pitwall.sources import payloads, prices
from pitwall.sources.tables import Inputs

ROUND_KEYS = ["series", "season", "round"]
#: The mart's values that a restatement compares, and the change that follows from them.
RESTATED = ["race_date", "best_position", "before_close", "after_close"]


def _requests(raw_results: DataFrame, inputs: Inputs) -> DataFrame:
    return ingest.sponsor_fanout(ingest.race_team_pairs(raw_results), ingest.team_sponsors(inputs.team_names, inputs.sponsor_links))


def _sides(requests: DataFrame, deduped: DataFrame) -> DataFrame:
    """Both as-of sides of every request that has a bar in its window."""
    bars = deduped.select("ticker", "trading_date", "close")
    rows = window_join(requests, bars, key="ticker", event_date="race_date", bar_date="trading_date")
    return asof_sides(rows, keys=[*REQUEST_KEYS, "race_date"], event_date="race_date", obs_date="trading_date", value="close")


def load_reconciliation(inputs: Inputs, as_of: dt.date | str | None = None) -> DataFrame:
    """One row per completed race: its result rows, price requests and what became of each request.

    Every request counts once: in ``n_no_bars``, ``n_one_sided``, ``n_no_finish``
    (priced, but no result of the team was usable) or ``n_mart``.  Races
    without landed results have zero counts.
    """
    latest = payloads.latest_payloads(inputs.race_payloads)
    races = ingest.completed_races(payloads.scan_calendar(latest), as_of)
    raw_results = materialize(ingest.flatten_results(payloads.scan_results(latest)))

    typed = raw_results.select(
        "series",
        dates.parse_int("season").alias("season"),
        dates.parse_int("round").alias("round"),
        (dates.parse_iso_date("date").isNull() | dates.parse_int("position").isNull()).alias("rejected"),
        "constructor",
    )
    known = inputs.team_names.select(F.col("constructor_id").alias("constructor"), F.lit(True).alias("known")).distinct()
    results = typed.join(known, on="constructor", how="left").groupBy(*ROUND_KEYS).agg(
        F.count(F.lit(1)).alias("n_results"),
        F.count_if("rejected").alias("n_rejected"),
        F.count_if(F.col("known").isNull()).alias("n_unknown"),
    )

    requests = _requests(raw_results, inputs)
    sides = _sides(requests, prices.dedupe_price_bars(inputs.price_bars)).withColumn("has_bars", F.lit(True))
    finished = models.stg_race_results(raw_results).select(*ROUND_KEYS, "constructor").distinct().withColumn("finished", F.lit(True))
    outcome = (
        F.when(F.col("has_bars").isNull(), "no_bars")
        .when(F.col("before_date").isNull() | F.col("after_date").isNull(), "one_sided")
        .when(F.col("finished").isNull(), "no_finish")
        .otherwise("mart")
    )
    priced = (
        requests.join(sides, on=[*REQUEST_KEYS, "race_date"], how="left")
        .join(finished, on=[*ROUND_KEYS, "constructor"], how="left")
        .withColumn("outcome", outcome)
        .groupBy(*ROUND_KEYS)
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            *[F.count_if(F.col("outcome") == o).alias(f"n_{o}") for o in ("no_bars", "one_sided", "no_finish", "mart")],
        )
    )
    counts = [c for c in (*results.columns, *priced.columns) if c.startswith("n_")]
    return (
        races.join(results, on=ROUND_KEYS, how="left")
        .join(priced, on=ROUND_KEYS, how="left")
        .select(*ROUND_KEYS, "race_name", "race_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
    )


def price_refetch_plan(inputs: Inputs, as_of: dt.date | str) -> DataFrame:
    """Per ticker, the date ranges ``[start_date, end_date)`` to ask the provider for again.

    A request of a race run by ``as_of`` is open while it has no price change.
    Windows of open requests of one ticker that overlap or touch are merged.
    """
    requests = _requests(models.results_from_payloads(inputs.race_payloads), inputs)
    requests = materialize(requests.where(F.col("race_date") <= F.lit(as_of).cast("date")))
    sides = _sides(requests, prices.dedupe_price_bars(inputs.price_bars))
    usable = sides.where(price_change_pct("before_close", "after_close").isNotNull())
    still_open = requests.join(usable, on=[*REQUEST_KEYS, "race_date"], how="left_anti")
    # All requests of a race date share one window, so a ticker has at most as many windows as there are race dates.
    windows = (
        still_open.select("ticker", "race_date", *ROUND_KEYS, "constructor")
        .distinct()
        .groupBy("ticker", dates.window_start("race_date").alias("start_date"), dates.window_end("race_date").alias("end_date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    in_order = Window.partitionBy("ticker").orderBy("start_date", "end_date")
    reached = F.max("end_date").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached >= F.col("start_date"), 0).otherwise(1)
    merged = windows.withColumn("opens", opens).withColumn("nth", F.sum("opens").over(in_order))
    return (
        merged.groupBy("ticker", "nth")
        .agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"), F.sum("n").alias("n_requests"))
        .drop("nth")
    )


def mart_restatement(inputs: Inputs, known_at: dt.datetime) -> DataFrame:
    """The mart rows that responses and bars fetched after ``known_at`` added, removed or revised.

    ``known_at`` needs a time zone.  Teams and sponsors are taken as they stand.
    """
    if known_at.tzinfo is None:
        raise ValueError("known_at needs a time zone")
    then = Inputs(
        race_payloads=inputs.race_payloads.where(F.col("fetched_at") <= F.lit(known_at)),
        team_names=inputs.team_names,
        sponsor_links=inputs.sponsor_links,
        price_bars=inputs.price_bars.where(F.col("fetched_at") <= F.lit(known_at)),
    )
    values = [*RESTATED, "price_change_pct"]

    def side(source: Inputs, name: str) -> DataFrame:
        renamed = [F.col(c).alias(f"{name}_{c}") for c in values]
        return models.ticker_variation(source).select(*REQUEST_KEYS, *renamed, F.lit(True).alias(name))

    both = side(then, "old").join(side(inputs, "new"), on=REQUEST_KEYS, how="full_outer")
    same = F.lit(True)
    for c in RESTATED:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~same, "revised")
    pairs = [f"{name}_{c}" for c in values for name in ("old", "new")]
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(*REQUEST_KEYS, "change", *pairs)


def mixed_fetch_check(inputs: Inputs) -> DataFrame:
    """Mart rows whose two closes came in different provider responses.

    Bars of one ticker fetched in the same second are one response.
    ``single_fetch_pct`` is the change between the same two days in the latest
    response that holds both, NULL when none does.
    """
    raw_results = models.results_from_payloads(inputs.race_payloads)
    fetched = F.date_trunc("second", "fetched_at")
    deduped = prices.dedupe_price_bars(inputs.price_bars)
    # The as-of step carries one value per bar, so a bar's close travels with its response.
    bars = deduped.select("ticker", "trading_date", F.struct("close", fetched.alias("response")).alias("close"))
    sides = models.request_sides(raw_results, inputs.team_names, inputs.sponsor_links, bars)
    mixed = materialize(
        sides.where(F.col("before_date").isNotNull() & F.col("after_date").isNotNull())
        .where(F.col("before_close.response") != F.col("after_close.response"))
        .select(
            *REQUEST_KEYS,
            "before_date",
            "after_date",
            price_change_pct(F.col("before_close.close"), F.col("after_close.close")).alias("price_change_pct"),
        )
    )
    span = ["ticker", "before_date", "after_date"]
    spans = mixed.select(*span).distinct()
    days = spans.select("ticker", F.explode(F.array("before_date", "after_date")).alias("trading_date")).distinct()
    wanted = prices.clean_bars(inputs.price_bars).join(days, on=["ticker", "trading_date"], how="left_semi")
    versions = latest_by_key(
        wanted.withColumn("response", fetched),
        keys=["ticker", "trading_date", "response"],
        order=["fetched_at", "close", "open", "high", "low", "volume"],
        payload=["close"],
    )
    start = versions.select("ticker", F.col("trading_date").alias("before_date"), "response", F.col("close").alias("first"))
    end = versions.select("ticker", F.col("trading_date").alias("after_date"), "response", F.col("close").alias("last"))
    single = (
        spans.join(start, on=["ticker", "before_date"])
        .join(end, on=["ticker", "after_date", "response"])
        .groupBy(*span)
        .agg(F.max_by(F.struct("first", "last"), "response").alias("closes"))
        .select(*span, price_change_pct(F.col("closes.first"), F.col("closes.last")).alias("single_fetch_pct"))
    )
    return mixed.join(single, on=span, how="left").select(*REQUEST_KEYS, "before_date", "after_date", "price_change_pct", "single_fetch_pct")


def finish_effect(mart: DataFrame) -> DataFrame:
    """Per series, the change in percentage points per finishing place further back.

    Finish and change are taken relative to the mean of the race, so a day on
    which all prices moved has no influence.  The standard error allows for
    dependent observations of one ticker.  Both are NULL when the teams of no race differ in
    finish; the error also with fewer than two tickers.
    """
    used = mart.where(F.col("price_change_pct").isNotNull()).select(*ROUND_KEYS, "ticker", F.col("best_position").cast("double").alias("x"), F.col("price_change_pct").alias("y"))
    used = materialize(used)
    means = used.groupBy(*ROUND_KEYS).agg(F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"), (F.min("x") != F.max("x")).alias("varies"))
    # A race whose teams all finished alike says nothing; its distances are exactly zero rather than rounding errors.
    x = F.when(F.col("varies"), F.col("x") - F.col("mean_x")).otherwise(0.0)
    centred = used.join(means, on=ROUND_KEYS).select("series", "season", "round", "ticker", x.alias("x"), (F.col("y") - F.col("mean_y")).alias("y"))
    tickers = centred.groupBy("series", "ticker").agg(F.sum(F.col("x") * F.col("y")).alias("xy"), F.sum(F.col("x") * F.col("x")).alias("xx"), F.count(F.lit(1)).alias("n"))
    totals = tickers.groupBy("series").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_tickers"),
        F.try_divide(F.sum("xy"), F.sum("xx")).alias("effect"),
        F.sum("xx").alias("total_xx"),
    )
    # A ticker's sum of x * (y - effect * x) follows from its two sums.
    score = F.col("xy") - F.col("effect") * F.col("xx")
    spread = tickers.join(totals.select("series", "effect"), on="series").groupBy("series").agg(F.sqrt(F.sum(score * score)).alias("spread"))
    races = means.groupBy("series").agg(F.count(F.lit(1)).alias("n_races"))
    error = F.when(F.col("n_tickers") >= 2, F.try_divide(F.col("spread"), F.col("total_xx")))
    return totals.join(spread, on="series").join(races, on="series").select("series", "n_rows", "n_races", "n_tickers", "effect", error.alias("std_error"))
