"""Studies of the prices, on rows made up for the tests and worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pitwall import schemas
from pitwall.plans import studies
from pitwall.sources import payloads

RACE = dt.date(2026, 3, 8)


def day(n: int) -> dt.date:
    return dt.date(2026, 3, n)


def test_volume_after_the_race_against_the_mean_before(spark):
    bars = [("A", 5, 100.0), ("A", 6, 0.0), ("A", 7, None), ("A", 8, 9e9), ("A", 9, 200.0), ("A", 10, 1.0)]
    bars += [("NOAFTER", 6, 1.0), ("NULLAFTER", 6, 5.0), ("NULLAFTER", 9, None), ("NULLAFTER", 10, 7.0), ("ZERO", 6, 0.0), ("ZERO", 9, 3.0)]
    rows = spark.createDataFrame([("s", 2026, 1, "x", t, RACE, day(d), v) for t, d, v in bars], "series string, season int, round int, constructor string, ticker string, race_date date, trading_date date, volume double")
    found = {r.ticker: (r.before_volume, r.after_volume, r.volume_ratio) for r in studies.volume_reaction(rows).collect()}
    assert found == {"A": (50.0, 200.0, 4.0), "NULLAFTER": (5.0, None, None), "ZERO": (0.0, 3.0, None)}


def _bars(spark, responses):
    rows = []
    for ticker, minute, closes in responses:
        for d, close in closes:
            rows.append((ticker, dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc), "UTC", 1.0, 1.0, 1.0, close, 1.0, dt.datetime(2026, 4, 1, 0, minute, tzinfo=dt.timezone.utc)))
    return spark.createDataFrame(rows, schemas.PRICE_BARS)


def test_changes_come_from_one_response_and_the_index_restarts_between_them(spark):
    bars = _bars(spark, [
        ("A", 1, [(2, 100.0), (3, 110.0), (4, 121.0)]),
        # Re-adjusted by a factor of two; it also revises the change on the 4th.
        ("A", 2, [(3, 200.0), (4, 250.0), (5, 125.0), (6, float("nan")), (7, 0.0)]),
        ("A", 3, [(9, 10.0), (10, 11.0)]),
        ("B", 1, [(2, None)]),
    ])
    found = [tuple(r) for r in studies.rebased_price_series(bars).orderBy("trading_date").collect()]
    assert found == [
        ("A", day(2), None, None, 100.0, day(2)),
        ("A", day(3), day(2), pytest.approx(10.0), pytest.approx(110.0), day(2)),
        ("A", day(4), day(3), pytest.approx(25.0), pytest.approx(137.5), day(2)),
        ("A", day(5), day(4), pytest.approx(-50.0), pytest.approx(68.75), day(2)),
        ("A", day(9), day(5), None, 100.0, day(9)),
        ("A", day(10), day(9), pytest.approx(10.0), pytest.approx(110.0), day(9)),
    ]


def test_race_weekends_are_compared_with_other_closed_days_of_the_same_ticker(spark):
    changes = [("A", 6, 9, 4.0), ("A", 13, 16, -1.0), ("A", 20, 23, 2.0), ("A", 9, 10, 50.0), ("B", 6, 9, -3.0), ("B", 13, 16, 1.0), ("C", 6, 9, 8.0)]
    series = spark.createDataFrame([(t, day(b), day(a), c) for t, a, b, c in changes], "ticker string, trading_date date, prev_date date, change_pct double")
    # Two teams share ticker A; the race on the 9th is a trading day and so not between two closes.
    requests = spark.createDataFrame([("s", t, day(d), team) for t, d, team in (("A", 8, "x"), ("A", 8, "y"), ("A", 9, "x"), ("B", 8, "x"), ("C", 8, "x"))], "series string, ticker string, race_date date, constructor string")
    found = [tuple(r) for r in studies.race_weekend_control(series, requests).collect()]
    # A: 4 - mean(-1, 2) = 3.5 and 4 - 1.5 = 2.5; B: -3 - 1 = -4 and 3 - 1 = 2; C has no other days.
    assert found == [("s", 2, 2, 3, pytest.approx(-0.25), pytest.approx(2.25), pytest.approx(3.75), pytest.approx(0.25))]


def test_sponsor_entries_name_the_closest_team(spark):
    teams = spark.createDataFrame([("f", "Ferrari", "s", "x"), ("f2", "Ferrari", "t", "x"), ("h", "Haas", "s", "x"), ("a", "Team A", "s", "x"), ("b", "Team B", "s", "x")], schemas.TEAM_NAMES)
    names = [("Ferrari", "A"), ("ferrari ", "A"), ("Ferari", "GONE"), ("Team C", "A"), ("Haas", "NEVER"), ("Haas", "NEVER")]
    links = spark.createDataFrame([(n, "brand", t, "x", t, "USD") for n, t in names], schemas.SPONSOR_LINKS)
    bars = _bars(spark, [("A", 1, [(2, 1.0), (10, 1.0)]), ("GONE", 1, [(3, 1.0)])])
    requests = spark.createDataFrame([(t, day(d)) for t, d in (("A", 8), ("GONE", 1), ("GONE", 8), ("GONE", 8), ("GONE", 15), ("NEVER", 1))], "ticker string, race_date date")
    found = {tuple(r) for r in studies.sponsor_list_review(links, teams, bars, requests).collect()}
    assert found == {
        ("Ferrari", "A", "Ferrari", 0, day(10), 0),
        ("ferrari ", "A", "Ferrari", 0, day(10), 0),
        ("Ferari", "GONE", "Ferrari", 1, day(3), 2),
        ("Team C", "A", None, 1, day(10), 0),
        ("Haas", "NEVER", "Haas", 0, None, 1),
    }


def test_points_and_sponsor_value_add_up_over_a_season(spark):
    entries = {1: [("a", "25"), ("a", "0.5"), ("b", "18"), (None, "99")], 2: [("b", "7.5"), ("c", None)], 3: [("a", "NaN"), ("c", "x")]}
    bodies = [
        (r, "s", "results", 2026, r, None, json.dumps({"MRData": {"RaceTable": {"Races": [{"season": "2026", "round": str(r), "Results": [{"points": p, "Constructor": {"constructorId": c}} for c, p in found]}]}}}))
        for r, found in entries.items()
    ]
    latest = spark.createDataFrame(bodies, "response_id long, series string, endpoint string, season int, round int, fetched_at timestamp, body string")
    changes = [(1, "a", 10.0), (1, "a", 30.0), (1, "b", None), (3, "a", -50.0), (3, "b", 10.0)]
    mart = spark.createDataFrame([("s", 2026, r, c, p) for r, c, p in changes], "series string, season int, round int, constructor string, price_change_pct double")
    found = {(r["round"], r.constructor): (r.points, r.standing, r.sponsors_pct, r.sponsors_value) for r in studies.championship_track(payloads.scan_points(latest), mart).collect()}
    assert found == {
        (1, "a"): (25.5, 1, 20.0, pytest.approx(120.0)),
        (1, "b"): (18.0, 2, None, 100.0),
        (2, "a"): (25.5, 1, None, pytest.approx(120.0)),
        (2, "b"): (25.5, 1, None, 100.0),
        (2, "c"): (0.0, 3, None, 100.0),
        (3, "a"): (25.5, 1, -50.0, pytest.approx(60.0)),
        (3, "b"): (25.5, 1, 10.0, pytest.approx(110.0)),
        (3, "c"): (0.0, 3, None, 100.0),
    }
