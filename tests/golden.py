"""A small, hand-worked event study built as landed inputs.

All names, ids, tickers and prices are made up for the tests.  Three races
(a Sunday, a Saturday and a Wednesday) are run and a fourth is scheduled
later; two teams have sponsors, one shares a ticker with the other, a third
team has none.  The expected mart below was worked out by hand from the
business-day windows:

| Race     | Day       | Window (end exclusive)     |
|----------|-----------|----------------------------|
| Alpha GP | Sunday    | 2026-03-02 to 2026-03-16   |
| Beta GP  | Saturday  | 2026-03-09 to 2026-03-23   |
| Gamma GP | Wednesday | 2026-03-25 to 2026-04-09   |
"""

from __future__ import annotations

import datetime as dt
import json
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from pitwall import schemas
from pitwall.sources.tables import Inputs

SERIES = "s01"
UTC = dt.timezone.utc

CALENDAR = [
    ("1", "Alpha GP", "2026-03-08"),
    ("2", "Beta GP", "2026-03-14"),
    ("3", "Gamma GP", "2026-04-01"),
    ("4", "Delta GP", "2026-12-06"),
]

# (round, driver, constructor id, position)
RESULTS = [
    ("1", "d1", "ferrari", "3"),
    ("1", "d2", "ferrari", "10"),
    ("1", "d3", "rb", "2"),
    ("1", "d4", "haas", "1"),
    ("2", "d1", "ferrari", "12"),
    ("2", "d2", "ferrari", "9"),
    ("2", "d3", "rb", "1"),
    ("3", "d1", "ferrari", "1"),
]

TEAMS = [
    ("ferrari", "Ferrari", SERIES, "Italian"),
    ("rb", "Racing Bulls", SERIES, "Italian"),
    ("haas", "Haas", SERIES, "American"),
]

SPONSORS = [
    ("Ferrari", "Acme", "AAA", "NYSE", "AAA", "USD"),
    ("Ferrari", "Bolt", "BBB", "Tokyo", "BBB.T", "JPY"),
    ("Racing Bulls", "Acme", "AAA", "NYSE", "AAA", "USD"),
    ("Racing Bulls", "Gone", "CCC", "NYSE", "CCC", "USD"),
]

ZONES = {"AAA": "America/New_York", "BBB.T": "Asia/Tokyo"}

# (ticker, trading day, close)
CLOSES = [
    ("AAA", "2026-03-05", 90.0),
    ("AAA", "2026-03-06", 100.0),
    ("AAA", "2026-03-09", 110.0),
    ("AAA", "2026-03-13", 120.0),
    ("AAA", "2026-03-16", 90.0),
    ("AAA", "2026-03-31", 80.0),
    ("AAA", "2026-04-01", 999.0),
    ("AAA", "2026-04-02", 80.0),
    ("BBB.T", "2026-03-02", 200.0),
    ("BBB.T", "2026-03-10", 250.0),
    ("BBB.T", "2026-03-23", 300.0),
    ("BBB.T", "2026-03-31", 0.0),
    ("BBB.T", "2026-04-02", 10.0),
]

FETCHED = dt.datetime(2026, 4, 20, 12, 0, tzinfo=UTC)

# series, season, constructor, round, race_name, race_date, best_position, ticker, before, after, pct
EXPECTED_MART = [
    (SERIES, 2026, "ferrari", 1, "Alpha GP", dt.date(2026, 3, 8), 3, "AAA", 100.0, 110.0, 10.0),
    (SERIES, 2026, "ferrari", 1, "Alpha GP", dt.date(2026, 3, 8), 3, "BBB.T", 200.0, 250.0, 25.0),
    (SERIES, 2026, "rb", 1, "Alpha GP", dt.date(2026, 3, 8), 2, "AAA", 100.0, 110.0, 10.0),
    (SERIES, 2026, "ferrari", 2, "Beta GP", dt.date(2026, 3, 14), 9, "AAA", 120.0, 90.0, -25.0),
    (SERIES, 2026, "rb", 2, "Beta GP", dt.date(2026, 3, 14), 1, "AAA", 120.0, 90.0, -25.0),
    (SERIES, 2026, "ferrari", 3, "Gamma GP", dt.date(2026, 4, 1), 1, "AAA", 80.0, 80.0, 0.0),
    (SERIES, 2026, "ferrari", 3, "Gamma GP", dt.date(2026, 4, 1), 1, "BBB.T", 0.0, 10.0, None),
]

EXPECTED_MISSING = [
    ("CCC", "Racing Bulls", "2026-03-02", "2026-03-16"),
    ("CCC", "Racing Bulls", "2026-03-09", "2026-03-23"),
]


def midnight(day: str, zone: str) -> dt.datetime:
    """Start of ``day`` in ``zone``, as a UTC instant."""
    d = dt.date.fromisoformat(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=ZoneInfo(zone)).astimezone(UTC)


def race_element(rnd: str, name: str, date: str, results: list[tuple] | None) -> dict:
    el = {"season": "2026", "round": rnd, "raceName": name, "date": date, "time": "13:00:00Z"}
    if results is not None:
        el["Results"] = [
            {
                "number": "1",
                "position": pos,
                "Driver": {"driverId": drv},
                "Constructor": {"constructorId": con, "name": con.title()},
                "status": "Finished",
            }
            for (drv, con, pos) in results
        ]
    return el


def results_body(rnd: str, rows: list[tuple]) -> str:
    name, date = next((n, d) for r, n, d in CALENDAR if r == rnd)
    race = race_element(rnd, name, date, rows)
    return json.dumps({"MRData": {"series": SERIES, "RaceTable": {"season": "2026", "round": rnd, "Races": [race]}}})


def calendar_body(races=CALENDAR) -> str:
    els = [race_element(r, n, d, None) for r, n, d in races]
    return json.dumps({"MRData": {"RaceTable": {"season": "2026", "Races": els}}})


def payload_rows() -> list[tuple]:
    """One calendar response and one results response per run round."""
    rows = [(1, SERIES, "races", 2026, None, dt.datetime(2026, 1, 5, tzinfo=UTC), 200, calendar_body())]
    for i, rnd in enumerate(["1", "2", "3"]):
        entries = [(drv, con, pos) for r, drv, con, pos in RESULTS if r == rnd]
        fetched = dt.datetime(2026, 4, 10 + i, tzinfo=UTC)
        rows.append((10 + i, SERIES, "results", 2026, int(rnd), fetched, 200, results_body(rnd, entries)))
    return rows


def bar_rows(closes=CLOSES, fetched: dt.datetime = FETCHED, zones: dict | None = None) -> list[tuple]:
    out = []
    for ticker, day, close in closes:
        zone = (zones or ZONES)[ticker]
        near = 0.0 if close is None or close != close else close
        out.append((ticker, midnight(day, zone), zone, near - 1, near + 1, near - 2, close, 1000.0, fetched))
    return out


def inputs(
    spark: SparkSession,
    payloads: list[tuple] | None = None,
    teams: list[tuple] | None = None,
    sponsors: list[tuple] | None = None,
    bars: list[tuple] | None = None,
) -> Inputs:
    """Landed inputs as DataFrames, the golden ones unless replaced."""
    return Inputs(
        race_payloads=spark.createDataFrame(payload_rows() if payloads is None else payloads, schemas.RACE_PAYLOADS),
        team_names=spark.createDataFrame(TEAMS if teams is None else teams, schemas.TEAM_NAMES),
        sponsor_links=spark.createDataFrame(SPONSORS if sponsors is None else sponsors, schemas.SPONSOR_LINKS),
        price_bars=spark.createDataFrame(bar_rows() if bars is None else bars, schemas.PRICE_BARS),
    )


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
