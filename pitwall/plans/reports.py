"""Reports served from the mart and the staged window bars.

These are the dashboard's lookups, rankings and averages, written for every
team, race and ticker at once instead of one pasted-in value at a time:
callers filter the result with ``Column`` predicates.  Races are named within
their season, because race names recur every season.  Rankings are
partitioned windows (a race's teams, a team's sponsors), so no window
partition grows with the data; the one ranking over all teams uses
:func:`pitwall.operators.ranking.global_row_number`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.expressions import change_direction as direction_expr
from pitwall.operators.ranking import global_row_number

MART_KEYS = ["series", "season", "round", "constructor", "ticker"]


def variation_by_round(mart: DataFrame) -> DataFrame:
    """The mart sorted by round; the order among equal rounds is free."""
    return mart.orderBy(F.col("round").asc_nulls_last())


def change_direction(mart: DataFrame) -> DataFrame:
    """Each mart row's change with its colour class (``green`` above zero, else ``red``)."""
    return mart.select(*MART_KEYS, "price_change_pct", direction_expr("price_change_pct").alias("direction"))


def variation_metrics(mart: DataFrame) -> DataFrame:
    """Detail-card metrics per (constructor, season, race_name, ticker)."""
    return mart.select(
        "constructor", "season", "race_name", "ticker", "before_close", "after_close", "price_change_pct", "best_position"
    )


def sponsor_leaderboard(mart: DataFrame) -> DataFrame:
    """Each team's sponsors in each race, ranked by change (highest first, NULLs last, then ticker)."""
    w = Window.partitionBy("constructor", "season", "race_name").orderBy(
        F.col("price_change_pct").desc_nulls_last(), F.col("ticker").asc()
    )
    return mart.select(
        "constructor",
        "season",
        "race_name",
        F.row_number().over(w).alias("rank"),
        "ticker",
        "before_close",
        "after_close",
        "price_change_pct",
    )


def _ranked_means(mart: DataFrame, group: list[str], within: list[str], with_count: bool = False) -> DataFrame:
    aggs = [F.avg("price_change_pct").alias("avg_variation")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_rows"))
    means = mart.groupBy(*group).agg(*aggs)
    order = [F.col("avg_variation").desc_nulls_last(), F.col("constructor").asc()]
    return means.withColumn("rank", F.row_number().over(Window.partitionBy(*within).orderBy(*order)))


def race_avg_variation(mart: DataFrame) -> DataFrame:
    """Unweighted mean change per team in each race, ranked within the race."""
    ranked = _ranked_means(mart, ["series", "season", "race_name", "constructor"], ["series", "season", "race_name"])
    return ranked.select("series", "season", "race_name", "constructor", "avg_variation", "rank")


def avg_variation_by_season(mart: DataFrame) -> DataFrame:
    """Mean change and row count per team within each series and season, ranked within it."""
    ranked = _ranked_means(mart, ["series", "season", "constructor"], ["series", "season"], with_count=True)
    return ranked.select("series", "season", "constructor", "avg_variation", "n_rows", "rank")


def season_avg_variation(mart: DataFrame) -> DataFrame:
    """Mean change per team over all its mart rows (not a mean of race means), ranked over all teams."""
    means = mart.groupBy("constructor").agg(F.avg("price_change_pct").alias("avg_variation"))
    ranked = global_row_number(means, [F.col("avg_variation").desc_nulls_last(), F.col("constructor").asc()])
    return ranked.select("constructor", "avg_variation", "rank")


def list_constructors(mart: DataFrame) -> DataFrame:
    """Distinct team ids of the mart in ascending order."""
    return mart.select("constructor").distinct().orderBy("constructor")


def list_races(mart: DataFrame) -> DataFrame:
    """Per (constructor, season): its races in round order, numbered ``ord`` from 1."""
    races = mart.groupBy("constructor", "season", "race_name").agg(F.min("round").alias("round"))
    w = Window.partitionBy("constructor", "season").orderBy(F.col("round").asc(), F.col("race_name").asc())
    return races.select("constructor", "season", "race_name", F.row_number().over(w).alias("ord"))


def race_date_lookup(mart: DataFrame) -> DataFrame:
    """The date of every (constructor, season, race_name) of the mart."""
    return mart.select("constructor", "season", "race_name", "race_date").distinct()


def list_tickers(mart: DataFrame) -> DataFrame:
    """Every ticker a team has mart rows for, over all races and seasons."""
    return mart.select("constructor", "ticker").distinct()


def ticker_currency(stg_ticker: DataFrame) -> DataFrame:
    """The currency of every ticker in the staged window bars (NULL when unknown)."""
    return stg_ticker.select("ticker", "currency").distinct()


def price_history(stg_ticker: DataFrame) -> DataFrame:
    """Every request's bars in date order, as the line and candlestick charts use them."""
    return stg_ticker.select(
        "ticker", "constructor", "race_date", "ticker_date", "ticker_open", "high", "low", "ticker_close", "volume"
    ).orderBy("ticker", "constructor", "race_date", "ticker_date")


def history_date_bounds(stg_ticker: DataFrame) -> DataFrame:
    """First and last trading day of every request's window bars."""
    return stg_ticker.groupBy("ticker", "constructor", "race_date").agg(
        F.min("ticker_date").alias("first_date"), F.max("ticker_date").alias("last_date")
    )


def variation_by_finish(mart: DataFrame) -> DataFrame:
    """Mean sponsor change by the team's best finishing position."""
    return mart.groupBy("best_position").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("price_change_pct").alias("n_valued"),
        F.avg("price_change_pct").alias("avg_variation"),
    )


def result_impact_correlation(mart: DataFrame) -> DataFrame:
    """Per series and season: Pearson correlation of best finish and sponsor change.

    NULL when fewer than two rows or either column has no variance.
    """
    valued = mart.where(F.col("price_change_pct").isNotNull())
    stats = valued.groupBy("series", "season").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(F.col("best_position").cast("double"), F.col("price_change_pct")).alias("both"),
        F.var_pop(F.col("best_position").cast("double")).alias("vx"),
        F.var_pop("price_change_pct").alias("vy"),
    )
    usable = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    # F.corr divides by zero, which is an error, where a column has no variance.
    r = F.try_divide("both", F.sqrt("vx") * F.sqrt("vy"))
    return stats.select("series", "season", "n", F.when(usable, r).alias("corr"))
