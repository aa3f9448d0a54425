"""The price-change mart on the hand-worked golden case, and its equivalent build paths."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from pitwall.plans import ingest, models
from pitwall.sources import prices, sponsors
from pitwall.testing import compare_rows
from tests import golden


def _raw_ticker(inp):
    raw = models.results_from_payloads(inp.race_payloads)
    links = sponsors.scan_sponsors(inp.sponsor_links)
    requests = ingest.sponsor_fanout(ingest.race_team_pairs(raw), ingest.team_sponsors(inp.team_names, links))
    deduped = prices.dedupe_price_bars(inp.price_bars)
    return raw, requests, deduped, ingest.flatten_prices(requests, deduped, ingest.currency_lookup(links))


def test_golden_mart(spark):
    mart = models.ticker_variation(golden.inputs(spark))
    assert compare_rows(golden.rows(mart), golden.EXPECTED_MART) == []


def test_mart_from_staging_equals_direct_build(spark):
    inp = golden.inputs(spark)
    raw, _, _, raw_ticker = _raw_ticker(inp)
    staged = models.ticker_variation_from_staging(models.stg_race_results(raw), models.stg_ticker_data(raw_ticker))
    assert compare_rows(golden.rows(staged), golden.EXPECTED_MART) == []


def test_raw_window_bars_and_missing_windows(spark):
    inp = golden.inputs(spark)
    _, requests, deduped, raw_ticker = _raw_ticker(inp)
    assert raw_ticker.count() == 22
    missing = ingest.missing_price_windows(requests, inp.team_names, deduped)
    assert sorted(golden.rows(missing)) == golden.EXPECTED_MISSING
    # the race-day bar is stored in the window but never chosen
    race_day = raw_ticker.where((F.col("ticker") == "AAA") & (F.col("date") == dt.date(2026, 4, 1)))
    assert race_day.count() == 1


def test_asof_sides_equal_first_ranked_rows(spark):
    inp = golden.inputs(spark)
    _, requests, deduped, _ = _raw_ticker(inp)
    rows = ingest.event_window_join(requests, deduped)
    keys = ["series", "season", "round", "constructor", "ticker"]
    before = models.asof_close_before(rows).select(*keys, "before_date", "before_close")
    first = models.rank_before(rows).where("rn = 1").select(*keys, "trading_date", "close")
    assert compare_rows(golden.rows(before), golden.rows(first)) == []
    after = models.asof_close_after(rows).select(*keys, "after_date", "after_close")
    first_after = models.rank_after(rows).where("rn = 1").select(*keys, "trading_date", "close")
    assert compare_rows(golden.rows(after), golden.rows(first_after)) == []


def test_nearest_bar_wins_even_with_null_close_and_nan_is_null(spark):
    closes = [c for c in golden.CLOSES if not (c[0] == "AAA" and c[1] == "2026-03-06")]
    closes += [("AAA", "2026-03-06", None)]
    bars = golden.bar_rows(closes) + golden.bar_rows([("AAA", "2026-03-09", float("nan"))], golden.FETCHED + dt.timedelta(days=1))
    mart = models.ticker_variation(golden.inputs(spark, bars=bars))
    alpha = {(r.constructor, r.ticker): r for r in mart.where("round = 1").collect()}
    row = alpha[("ferrari", "AAA")]
    assert row.before_close is None and row.after_close is None and row.price_change_pct is None
    assert alpha[("ferrari", "BBB.T")].price_change_pct == 25.0


def test_repeated_sponsor_row_and_brand_counts_once(spark):
    links = golden.SPONSORS + [golden.SPONSORS[0], ("Ferrari", "Acme Two", "AAA", "NYSE", "AAA", "USD")]
    mart = models.ticker_variation(golden.inputs(spark, sponsors=links))
    assert compare_rows(golden.rows(mart), golden.EXPECTED_MART) == []


def test_weekend_bar_counts_in_window(spark):
    # an exchange that trades on Sunday: a bar on Sunday 2026-03-15 is the first after Saturday's race
    links = golden.SPONSORS + [("Racing Bulls", "Dune", "SUN", "Desert Exchange", "SUN.X", "SAR")]
    bars = golden.bar_rows() + golden.bar_rows(
        [("SUN.X", "2026-03-12", 50.0), ("SUN.X", "2026-03-15", 55.0)], zones={"SUN.X": "Asia/Riyadh"}
    )
    mart = models.ticker_variation(golden.inputs(spark, sponsors=links, bars=bars))
    row = mart.where("ticker = 'SUN.X' AND round = 2").collect()
    assert len(row) == 1 and math.isclose(row[0].price_change_pct, 10.0)
