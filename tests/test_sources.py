"""Validation of landed responses, the latest body per resource, scans, sponsors and bars."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.sources.payloads import is_well_formed_json
from pitwall.sources import payloads, prices, sponsors
from tests import golden

UTC = dt.timezone.utc


def _payloads(spark, rows):
    return spark.createDataFrame(rows, schemas.RACE_PAYLOADS)


def _at(day: int) -> dt.datetime:
    return dt.datetime(2026, 5, day, tzinfo=UTC)


def test_quarantine_reasons(spark):
    good = golden.calendar_body()
    rows = [
        (1, "s", "races", 2026, None, _at(1), 503, None),
        (2, "s", "races", 2026, None, _at(2), 200, None),
        (3, "s", "races", 2026, None, _at(3), 200, good[:40]),
        (4, "s", "races", 2026, None, _at(4), 200, good + " trailing"),
        (5, "s", "results", 2026, 1, _at(5), 200, json.dumps({"MRData": {"RaceTable": {"Races": {"a": 1}}}})),
        (6, "s", "constructors", 2026, None, _at(6), 200, good),
        (7, "s", "laps", 2026, 1, _at(7), 200, good),
        (8, "s", " RACES ", 2026, None, _at(8), 200, json.dumps({"MRData": {"RaceTable": {"Races": []}}})),
    ]
    got = {r.response_id: r.reason for r in payloads.payload_quarantine(_payloads(spark, rows)).collect()}
    assert got == {1: "failed_call", 2: "failed_call", 3: "bad_json", 4: "bad_json", 5: "bad_shape", 6: "bad_shape", 7: "bad_endpoint"}


def test_latest_valid_response_wins_and_null_rounds_group(spark):
    old = golden.calendar_body(golden.CALENDAR[:2])
    new = golden.calendar_body(golden.CALENDAR)
    rows = [
        (1, "s", "races", 2026, None, _at(1), 200, old),
        (2, "s", "Races", 2026, None, _at(3), 200, new),
        (3, "s", "races", 2026, None, _at(3), 200, old),  # same instant, greater id wins
        (4, "s", "races", 2026, None, _at(9), 500, None),  # a later failed call is ignored
        (5, "s", "races", 2027, None, _at(2), 200, "{broken"),  # a season with no valid response
    ]
    latest = payloads.latest_payloads(_payloads(spark, rows)).collect()
    assert [(r.response_id, r.endpoint, r.season, r.round) for r in latest] == [(3, "races", 2026, None)]
    assert latest[0].body == old


def test_scans_keep_text_and_skip_unparsable_elements(spark):
    races = [
        {"season": "2026", "round": "1", "raceName": "Grand Prix d'Été", "date": "2026-03-08"},
        {"season": "2026", "round": "x", "raceName": "Bad round", "date": "2026-03-15"},
        {"season": "2026", "round": "3", "raceName": "Bad date", "date": "soon"},
    ]
    cal = json.dumps({"MRData": {"RaceTable": {"Races": races}}})
    res = json.dumps(
        {"MRData": {"RaceTable": {"Races": [
            {"season": "2026", "round": "1", "raceName": "Grand Prix d'Été", "date": "2026-03-08",
             "Results": [{"position": "1", "Driver": {"driverId": "d1"}, "Constructor": {"constructorId": "c1"}},
                         {"Driver": {"driverId": "d2"}}]}]}}}
    )
    teams = json.dumps({"MRData": {"ConstructorTable": {"Constructors": [
        {"constructorId": "c1", "name": "Équipe O'Neil"}, {"constructorId": "c1", "name": "Équipe O'Neil"}]}}})
    rows = [
        (1, "s", "races", 2026, None, _at(1), 200, cal),
        (2, "s", "results", 2026, 1, _at(1), 200, res),
        (3, "s", "constructors", 2026, None, _at(1), 200, teams),
        (4, "s", "results", 2026, None, _at(1), 200, res),  # results without a round are not read
    ]
    latest = payloads.latest_payloads(_payloads(spark, rows))
    cal_rows = [tuple(r) for r in payloads.scan_calendar(latest).collect()]
    assert cal_rows == [("s", 2026, 1, "Grand Prix d'Été", dt.date(2026, 3, 8))]
    scanned = payloads.scan_results(latest).collect()
    assert len(scanned) == 1
    assert [tuple(e) for e in scanned[0].results] == [("1", "d1", "c1"), (None, "d2", None)]
    team_rows = [tuple(r) for r in payloads.scan_constructors(latest).collect()]
    assert team_rows == [("s", 2026, "c1", "Équipe O'Neil")] * 2


def test_sponsor_header_is_checked(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text("constructor,sponsor,ticker,exchange,quote_ticker,currency\nTeam ,Acme,007,X,007.X,\n")
    df = sponsors.read_sponsor_csv(spark, str(good))
    assert [tuple(r) for r in df.collect()] == [("Team ", "Acme", "007", "X", "007.X", None)]
    bad = tmp_path / "bad.csv"
    bad.write_text("team,sponsor,ticker,exchange,quote_ticker,currency\nT,A,1,X,1.X,USD\n")
    with pytest.raises(ValueError):
        sponsors.read_sponsor_csv(spark, str(bad))


def test_scan_prices_range_is_end_exclusive(spark):
    deduped = prices.dedupe_price_bars(golden.inputs(spark).price_bars)
    got = [r.trading_date for r in prices.scan_prices(deduped, "AAA", "2026-03-06", "2026-03-13").orderBy("trading_date").collect()]
    assert got == [dt.date(2026, 3, 6), dt.date(2026, 3, 9)]
    assert prices.scan_prices(deduped, "aaa", "2026-01-01", "2027-01-01").count() == 0


def test_only_one_whole_json_value_is_well_formed(spark):
    # Bodies made up for the test.
    good = ['{"a": [1]}', "[1, 2]", "3"]
    bad = ['{"a": 1}]', '{"a": 1}] junk', "{'a': 1}", '{"a": "x\ty"}', '{"a": 1', "", "1, 2", '{"a": 1} {"b": 2}']
    rows = spark.createDataFrame([(b,) for b in good + bad], "body string")
    found = {r.body: r.ok for r in rows.select("body", is_well_formed_json(F.col("body")).alias("ok")).collect()}
    assert [found[b] for b in good + bad] == [True] * len(good) + [False] * len(bad)


def test_a_member_named_twice_is_valid_and_its_last_value_counts(spark):
    race = '{"season": "2026", "season": "2026", "round": "1", "round": "2", "raceName": "Alpha GP", "date": "2026-03-08"}'
    body = '{"a": 1, "a": 2, "MRData": {"RaceTable": {"Races": [' + race + "]}}}"
    before = spark.conf.get("spark.sql.variant.allowDuplicateKeys")
    landed = spark.createDataFrame([(1, "s", "races", 2026, None, dt.datetime(2026, 1, 5, tzinfo=golden.UTC), 200, body)], schemas.RACE_PAYLOADS)
    assert payloads.payload_quarantine(landed).count() == 0
    found = payloads.scan_calendar(payloads.latest_payloads(landed)).collect()
    assert [tuple(r) for r in found] == [("s", 2026, 2, "Alpha GP", dt.date(2026, 3, 8))]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == before
