"""Studies of the landed prices themselves: trading volume, mended price series, a control for race weekends.

The mart compares two closes of a request.  These plans ask what that comparison
rests on: whether a race draws trading at all, what prices did when closes come
from differently adjusted responses, whether prices move over any closed-market
days as they do over a race weekend, and whether the sponsor list still names
teams and tickers that exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.latest import latest_by_key
from pitwall.plans.ingest import REQUEST_KEYS
from pitwall.sources import prices

#: Team names are compared in this many blocks, so that the comparisons spread over tasks.
NAME_BLOCKS = 16


def volume_reaction(window_rows: DataFrame) -> DataFrame:
    """Volume on the first trading day after the race against the mean of the days before it.

    One row for each price request with a bar on both sides of the race.  The
    ratio is NULL when either volume is NULL or the mean before is zero.
    """
    day, race = F.col("trading_date"), F.col("race_date")
    volumes = window_rows.groupBy(*REQUEST_KEYS, "race_date").agg(
        F.count(F.when(day < race, 1)).alias("n_before"),
        F.count(F.when(day > race, 1)).alias("n_after"),
        F.avg(F.when(day < race, F.col("volume"))).alias("before_volume"),
        F.min_by("volume", F.when(day > race, day)).alias("after_volume"),
    )
    both = volumes.where((F.col("n_before") > 0) & (F.col("n_after") > 0))
    return both.select(*REQUEST_KEYS, "before_volume", "after_volume", F.try_divide("after_volume", "before_volume").alias("volume_ratio"))


def rebased_price_series(bars: DataFrame) -> DataFrame:
    """Each ticker's daily changes and an index of them, with both closes of a change from one response.

    A provider re-adjusts old prices, so closes of two responses may differ by a
    factor.  Bars of a ticker fetched in the same second are one response.  A change
    is taken from the latest response that holds both days; where none does it is
    NULL, and the index starts again at 100 (``chain_start``).  Closes that are
    NULL, not finite or not above zero don't count as held.
    """
    response = F.date_trunc("second", "fetched_at")
    picked = latest_by_key(
        prices.clean_bars(bars).withColumn("response", response),
        keys=["ticker", "response", "trading_date"],
        order=["fetched_at", "close", "open", "high", "low", "volume"],
        payload=["close"],
    )
    held = picked.where((F.col("close") > 0) & (F.col("close") < float("inf")))
    within = Window.partitionBy("ticker", "response").orderBy("trading_date")
    steps = held.select(
        "ticker",
        "trading_date",
        F.struct(
            F.lag("trading_date").over(within).alias("since"),
            "response",
            ((F.col("close") - F.lag("close").over(within)) / F.lag("close").over(within) * 100).alias("pct"),
        ).alias("step"),
    )
    # No response's previous day is later than the series' own.  So if one holds both days, the greatest step is of the latest such.
    days = steps.groupBy("ticker", "trading_date").agg(F.max("step").alias("step"))
    # A ticker has one row a day here, however often it was fetched.
    by_day = Window.partitionBy("ticker").orderBy("trading_date")
    changes = days.withColumn("prev_date", F.lag("trading_date").over(by_day)).withColumn("change_pct", F.when(F.col("step.since") == F.col("prev_date"), F.col("step.pct")))
    chained = changes.withColumn("chain_start", F.max(F.when(F.col("change_pct").isNull(), F.col("trading_date"))).over(by_day))
    chain = Window.partitionBy("ticker", "chain_start").orderBy("trading_date").rowsBetween(Window.unboundedPreceding, 0)
    level = 100 * F.product(1 + F.coalesce("change_pct", F.lit(0.0)) / 100).over(chain)
    return chained.select("ticker", "trading_date", "prev_date", "change_pct", level.alias("index_level"), "chain_start")


def race_weekend_control(series: DataFrame, requests: DataFrame) -> DataFrame:
    """Changes over closed-market days with a race of the ticker's teams against those without, for each championship.

    ``series`` are rows of :func:`rebased_price_series`.  Each ticker is compared
    with itself: the mean change over race days minus that over other closed days,
    and the same for absolute changes.  The result has their means over tickers with
    both kinds, and the standard errors (NULL for one ticker).
    """
    closed = series.where(F.col("change_pct").isNotNull() & (F.date_diff("trading_date", "prev_date") > 1)).select("ticker", "trading_date", "prev_date", "change_pct")
    races = requests.select("series", "ticker", "race_date").distinct()
    between = closed.select("ticker", "trading_date", F.explode(F.sequence(F.date_add("prev_date", 1), F.date_sub("trading_date", 1))).alias("race_date"))
    raced = between.join(races, ["ticker", "race_date"]).select("series", "ticker", "trading_date").distinct().withColumn("raced", F.lit(True))
    counted = closed.join(races.select("series", "ticker").distinct(), "ticker").join(raced, ["series", "ticker", "trading_date"], "left")
    race, pct = F.col("raced").isNotNull(), F.col("change_pct")
    tickers = counted.groupBy("series", "ticker").agg(
        F.count(F.when(race, 1)).alias("n_race"),
        F.count(F.when(~race, 1)).alias("n_free"),
        (F.avg(F.when(race, pct)) - F.avg(F.when(~race, pct))).alias("d"),
        (F.avg(F.when(race, F.abs(pct))) - F.avg(F.when(~race, F.abs(pct)))).alias("a"),
    )
    n = F.count(F.lit(1))

    def error(c: str) -> Column:
        return F.when(n > 1, F.stddev_samp(c) / F.sqrt(n))

    return tickers.where((F.col("n_race") > 0) & (F.col("n_free") > 0)).groupBy("series").agg(
        n.alias("n_tickers"),
        F.sum("n_race").alias("n_race"),
        F.sum("n_free").alias("n_free"),
        F.avg("d").alias("diff_pct"),
        F.avg("a").alias("abs_diff_pct"),
        error("d").alias("diff_se"),
        error("a").alias("abs_diff_se"),
    )


def championship_track(points: DataFrame, mart: DataFrame) -> DataFrame:
    """Each team's championship points after every round, next to what its sponsors' shares made over the races.

    ``points`` has one row for each result entry.  A team has a row from its first
    entry of the season on.  ``sponsors_value`` starts each season at 100 and
    follows the mean change of the team's sponsors over each race; a race without
    one leaves it as it is.
    """
    season = ["series", "season"]
    scored = points.groupBy(*season, "round", "constructor").agg(F.sum("points").alias("scored"))
    first = scored.groupBy(*season, "constructor").agg(F.min("round").alias("first"))
    grid = scored.select(*season, "round").distinct().join(first, season).where(F.col("round") >= F.col("first")).drop("first")
    changes = mart.groupBy(*season, "round", "constructor").agg(F.avg("price_change_pct").alias("sponsors_pct"))
    keys = [*season, "round", "constructor"]
    # A window holds one team's rounds of a season, or one round's teams.
    so_far = Window.partitionBy(*season, "constructor").orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    tracked = grid.join(scored, keys, "left").join(changes, keys, "left").select(
        *keys,
        F.sum(F.coalesce("scored", F.lit(0.0))).over(so_far).alias("points"),
        "sponsors_pct",
        (100 * F.product(1 + F.coalesce("sponsors_pct", F.lit(0.0)) / 100).over(so_far)).alias("sponsors_value"),
    )
    standing = F.rank().over(Window.partitionBy(*season, "round").orderBy(F.desc("points")))
    return tracked.select(*keys, "points", standing.alias("standing"), "sponsors_pct", "sponsors_value")


def _bare(name: str) -> Column:
    return F.regexp_replace(F.lower(name), r"(?U)^\s+|\s+$", "")


def closest_teams(names: DataFrame, team_names: DataFrame) -> DataFrame:
    """(constructor, team_name, edits): the team that each distinct name most likely means.

    An equal name wins with 0 edits.  Only names that equal none are compared with
    all teams, letter case and outer white space aside; if several teams are equally
    close, the name is NULL.
    """
    wanted, teams = names.select("constructor").distinct(), team_names.select("constructor_name").distinct()
    equal = wanted.join(teams, F.col("constructor") == F.col("constructor_name")).select("constructor", F.col("constructor_name").alias("team_name"), F.lit(0).alias("edits"))
    blocks = teams.withColumn("block", F.pmod(F.hash("constructor_name"), F.lit(NAME_BLOCKS)))
    unknown = wanted.join(teams, F.col("constructor") == F.col("constructor_name"), "left_anti").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(NAME_BLOCKS - 1))))
    compared = unknown.join(blocks, "block").select("constructor", "constructor_name", F.levenshtein(_bare("constructor"), _bare("constructor_name")).alias("edits"))
    as_close = compared.groupBy("constructor", "edits").agg(F.count(F.lit(1)).alias("n"), F.min("constructor_name").alias("name"))
    closest = as_close.groupBy("constructor").agg(F.min(F.struct("edits", "n", "name")).alias("best"))
    return equal.unionByName(closest.select("constructor", F.when(F.col("best.n") == 1, F.col("best.name")).alias("team_name"), "best.edits"))


def sponsor_list_review(sponsor_links: DataFrame, team_names: DataFrame, bars: DataFrame, requests: DataFrame) -> DataFrame:
    """Each entry of the sponsor list with the team it most likely means and how long its ticker has been silent.

    ``races_since`` counts the race days after the ticker's last bar on which any
    team's request asked for it; all of them if it never had a bar.
    """
    entries = sponsor_links.select("constructor", F.col("quote_ticker").alias("ticker")).distinct()
    last = prices.with_trading_date(bars).groupBy("ticker").agg(F.max("trading_date").alias("last_bar"))
    asked = requests.select("ticker", "race_date").distinct().join(last, "ticker", "left")
    since = asked.where(F.col("last_bar").isNull() | (F.col("race_date") > F.col("last_bar"))).groupBy("ticker").agg(F.count(F.lit(1)).alias("races_since"))
    reviewed = entries.join(closest_teams(entries, team_names), "constructor", "left").join(last, "ticker", "left").join(since, "ticker", "left")
    return reviewed.select("constructor", "ticker", "team_name", "edits", "last_bar", F.coalesce("races_since", F.lit(0)).alias("races_since"))
