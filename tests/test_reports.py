"""Lookups, rankings and means of the hand-worked mart, each with its rows written out."""

from __future__ import annotations

import datetime as dt

import pytest

from pitwall import schemas
from pitwall.plans import models, reports
from tests import golden

ALPHA, BETA, GAMMA = dt.date(2026, 3, 8), dt.date(2026, 3, 14), dt.date(2026, 4, 1)


@pytest.fixture(scope="module")
def mart(spark):
    return spark.createDataFrame(golden.EXPECTED_MART[::-1], schemas.TICKER_VARIATION)


@pytest.fixture(scope="module")
def staged(spark):
    """Staged window bars made up for the tests, out of order."""
    rows = [("AAA", "rb", ALPHA, 9, "USD"), ("AAA", "rb", ALPHA, 5, "USD"), ("AAA", "ferrari", ALPHA, 6, "USD"), ("CCC", "rb", BETA, 13, None), ("AAA", "rb", BETA, 12, "USD")]
    return spark.createDataFrame([(t, c, r, dt.date(2026, 3, d), cur, 1.0, 2.0, 3.0, 0.5, 7.0) for t, c, r, d, cur in rows], schemas.STG_TICKER_DATA)


def test_sponsors_of_a_team_rank_by_change_with_unknown_last(mart):
    found = {(r.constructor, r.race_name, r.rank, r.ticker, r.price_change_pct) for r in reports.sponsor_leaderboard(mart).collect()}
    assert found == {
        ("ferrari", "Alpha GP", 1, "BBB.T", 25.0),
        ("ferrari", "Alpha GP", 2, "AAA", 10.0),
        ("rb", "Alpha GP", 1, "AAA", 10.0),
        ("ferrari", "Beta GP", 1, "AAA", -25.0),
        ("rb", "Beta GP", 1, "AAA", -25.0),
        ("ferrari", "Gamma GP", 1, "AAA", 0.0),
        ("ferrari", "Gamma GP", 2, "BBB.T", None),
    }


def test_detail_metrics(mart):
    found = golden.rows(reports.variation_metrics(mart).where("race_name = 'Alpha GP'"))
    assert sorted(found) == [
        ("ferrari", 2026, "Alpha GP", "AAA", 100.0, 110.0, 10.0, 3),
        ("ferrari", 2026, "Alpha GP", "BBB.T", 200.0, 250.0, 25.0, 3),
        ("rb", 2026, "Alpha GP", "AAA", 100.0, 110.0, 10.0, 2),
    ]


def test_lookups_of_teams_races_and_tickers(mart):
    assert golden.rows(reports.list_constructors(mart)) == [("ferrari",), ("rb",)]
    assert sorted(golden.rows(reports.list_races(mart))) == [
        ("ferrari", 2026, "Alpha GP", 1),
        ("ferrari", 2026, "Beta GP", 2),
        ("ferrari", 2026, "Gamma GP", 3),
        ("rb", 2026, "Alpha GP", 1),
        ("rb", 2026, "Beta GP", 2),
    ]
    assert sorted(golden.rows(reports.race_date_lookup(mart).where("constructor = 'rb'"))) == [("rb", 2026, "Alpha GP", ALPHA), ("rb", 2026, "Beta GP", BETA)]
    assert sorted(golden.rows(reports.list_tickers(mart))) == [("ferrari", "AAA"), ("ferrari", "BBB.T"), ("rb", "AAA")]


def test_the_mart_comes_in_round_order(mart):
    assert [r["round"] for r in reports.variation_by_round(mart).collect()] == [1, 1, 1, 2, 2, 3, 3]


def test_history_comes_in_date_order_with_its_bounds_and_currency(staged):
    history = [(r.ticker, r.constructor, r.race_date, r.ticker_date.day) for r in reports.price_history(staged).collect()]
    assert history == [("AAA", "ferrari", ALPHA, 6), ("AAA", "rb", ALPHA, 5), ("AAA", "rb", ALPHA, 9), ("AAA", "rb", BETA, 12), ("CCC", "rb", BETA, 13)]
    bounds = {(r.ticker, r.constructor, r.race_date, r.first_date.day, r.last_date.day) for r in reports.history_date_bounds(staged).collect()}
    assert bounds == {("AAA", "ferrari", ALPHA, 6, 6), ("AAA", "rb", ALPHA, 5, 9), ("AAA", "rb", BETA, 12, 12), ("CCC", "rb", BETA, 13, 13)}
    assert set(golden.rows(reports.ticker_currency(staged))) == {("AAA", "USD"), ("CCC", None)}


def test_means_by_season_and_finish(mart):
    assert set(golden.rows(reports.avg_variation_by_season(mart))) == {("s01", 2026, "ferrari", 2.5, 5, 1), ("s01", 2026, "rb", -7.5, 2, 2)}
    assert set(golden.rows(reports.variation_by_finish(mart))) == {(1, 3, 2, -12.5), (2, 1, 1, 10.0), (3, 2, 2, 17.5), (9, 1, 1, -25.0)}


def test_correlation_of_finish_and_change(spark):
    rows = [("s", 2025, 1, 3.0), ("s", 2025, 2, 2.0), ("s", 2025, 3, 1.0), ("s", 2025, 4, None), ("s", 2026, 1, 3.0), ("t", 2025, 1, 3.0), ("t", 2025, 1, 4.0)]
    table = spark.createDataFrame(rows, "series string, season int, best_position int, price_change_pct double")
    found = {(r.series, r.season): (r.n, r.corr) for r in reports.result_impact_correlation(table).collect()}
    assert found == {("s", 2025): (3, pytest.approx(-1.0)), ("s", 2026): (1, None), ("t", 2025): (2, None)}


def test_returns_around_the_race_by_business_day(spark):
    closes = [(5, 50.0), (6, 100.0), (9, 110.0), (10, None)]
    rows = spark.createDataFrame([("s", 2026, 1, "x", "A", ALPHA, dt.date(2026, 3, d), c) for d, c in closes], "series string, season int, round int, constructor string, ticker string, race_date date, trading_date date, close double")
    found = {r.offset: (r.n_bars, r.n_valued, r.avg_return_pct) for r in models.event_time_profile(rows).collect()}
    assert found == {-2: (1, 1, -50.0), -1: (1, 1, 0.0), 1: (1, 1, pytest.approx(10.0)), 2: (1, 0, None)}
