"""Audits of the mart on the hand-worked golden case."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from pitwall.plans import audits, models
from pitwall.testing import compare_rows
from tests import golden

D = dt.date


def test_reconciliation_counts_every_request_once(spark):
    payloads = golden.payload_rows()
    # Round 2 fetched again, made up: an unknown team, and Racing Bulls only with an unclassified driver.
    body = golden.results_body("2", [("d1", "ferrari", "12"), ("d3", "rb", "NC"), ("d9", "ghost", "4")])
    payloads.append((99, golden.SERIES, "results", 2026, 2, dt.datetime(2026, 4, 30, tzinfo=golden.UTC), 200, body))
    found = audits.load_reconciliation(golden.inputs(spark, payloads=payloads), "2026-12-31")
    # n_results, n_rejected, n_unknown, n_requests, n_no_bars, n_one_sided, n_no_finish, n_mart
    assert compare_rows(
        golden.rows(found),
        [
            ("s01", 2026, 1, "Alpha GP", D(2026, 3, 8), 4, 0, 0, 4, 1, 0, 0, 3),
            ("s01", 2026, 2, "Beta GP", D(2026, 3, 14), 3, 1, 1, 4, 1, 1, 1, 1),
            ("s01", 2026, 3, "Gamma GP", D(2026, 4, 1), 1, 0, 0, 2, 0, 0, 0, 2),
            ("s01", 2026, 4, "Delta GP", D(2026, 12, 6), 0, 0, 0, 0, 0, 0, 0, 0),
        ],
    ) == []


def test_refetch_plan_merges_overlapping_windows(spark):
    found = audits.price_refetch_plan(golden.inputs(spark), "2026-04-30")
    assert compare_rows(
        golden.rows(found),
        [
            ("BBB.T", D(2026, 3, 9), D(2026, 3, 23), 1),  # Beta GP: a close before the race only
            ("BBB.T", D(2026, 3, 25), D(2026, 4, 9), 1),  # Gamma GP: the close before is zero
            ("CCC", D(2026, 3, 2), D(2026, 3, 23), 2),  # never a bar; two windows that overlap
        ],
    ) == []
    assert audits.price_refetch_plan(golden.inputs(spark), "2026-03-01").count() == 0


def test_restatement_of_added_and_revised_rows(spark):
    later = golden.FETCHED + dt.timedelta(days=10)
    bars = golden.bar_rows() + golden.bar_rows([("AAA", "2026-03-09", 105.0), ("BBB.T", "2026-03-20", 275.0)], later)
    inputs = golden.inputs(spark, bars=bars)
    found = audits.mart_restatement(inputs, golden.FETCHED)
    changes = {(r.round, r.constructor, r.ticker): (r.change, r.old_after_close, r.new_after_close) for r in found.collect()}
    assert changes == {
        (1, "ferrari", "AAA"): ("revised", 110.0, 105.0),
        (1, "rb", "AAA"): ("revised", 110.0, 105.0),
        (2, "ferrari", "BBB.T"): ("added", None, 275.0),
    }
    assert audits.mart_restatement(inputs, later).count() == 0
    assert {r.change for r in audits.mart_restatement(inputs, dt.datetime(2020, 1, 1, tzinfo=golden.UTC)).collect()} == {"added"}
    with pytest.raises(ValueError):
        audits.mart_restatement(inputs, dt.datetime(2026, 1, 1))


def test_mixed_fetches_and_the_change_inside_one_response(spark):
    later = golden.FETCHED + dt.timedelta(days=10)
    earlier = golden.FETCHED - dt.timedelta(days=1)
    bars = [
        *golden.bar_rows(),
        *golden.bar_rows([("AAA", "2026-03-09", 55.0)], later),
        *golden.bar_rows([("AAA", "2026-03-06", 10.0), ("AAA", "2026-03-09", 30.0)], earlier),
    ]
    found = audits.mixed_fetch_check(golden.inputs(spark, bars=bars))
    days = (D(2026, 3, 6), D(2026, 3, 9))
    assert compare_rows(
        golden.rows(found),
        [("s01", 2026, 1, "ferrari", "AAA", *days, -45.0, 10.0), ("s01", 2026, 1, "rb", "AAA", *days, -45.0, 10.0)],
    ) == []
    assert audits.mixed_fetch_check(golden.inputs(spark)).count() == 0


def test_finish_effect_within_races(spark):
    found = audits.finish_effect(models.ticker_variation(golden.inputs(spark))).collect()
    # Alpha GP: places 3, 3, 2 and changes 10, 25, 10; Beta GP: places 9, 1 and equal changes; Gamma GP: one row.
    xx = 2 / 3 + 32
    effect = 5 / xx
    aaa = (1 / 3 * -5 + 2 / 3 * 5) - effect * (1 / 9 + 4 / 9 + 32)
    bbb = 1 / 3 * 10 - effect / 9
    row = found[0]
    assert len(found) == 1 and tuple(row)[:4] == ("s01", 6, 3, 2)
    assert math.isclose(row.effect, effect)
    assert math.isclose(row.std_error, math.hypot(aaa, bbb) / xx)
