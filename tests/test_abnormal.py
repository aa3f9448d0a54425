"""Market-adjusted change against a brute-force peer average, on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from pitwall.plans import models
from pitwall.testing import compare_rows

D = dt.date
TUE, FRI, MON, WED = D(2026, 3, 31), D(2026, 3, 27), D(2026, 4, 6), D(2026, 4, 8)

# (ticker, trading_date, close); one bar per ticker and day, as after de-duplication.
BARS = [
    ("AAA", FRI, 100.0), ("AAA", MON, 110.0),
    ("BBB", FRI, 50.0), ("BBB", MON, 45.0),
    ("CCC", FRI, 20.0), ("CCC", MON, 22.0),
    ("DDD", FRI, 0.0), ("DDD", MON, 5.0),  # zero start close: no usable change
    ("EEE", FRI, 10.0),  # no bar on the end day
    ("FFF", FRI, None), ("FFF", MON, 12.0),  # NULL start close
    ("GGG", FRI, 30.0), ("GGG", MON, 33.0),  # the only ticker quoted in its currency
    ("HHH", FRI, 40.0), ("HHH", MON, 44.0),  # currency listed as NULL
    ("III", FRI, 8.0), ("III", MON, 9.0),  # no currency row at all
    ("AAA", TUE, 120.0), ("BBB", TUE, 60.0), ("CCC", TUE, 21.0),
    ("AAA", WED, 90.0), ("CCC", WED, 24.0),
]
CURRENCIES = [
    ("AAA", "USD"), ("BBB", "USD"), ("CCC", "USD"), ("DDD", "USD"), ("EEE", "USD"), ("FFF", "USD"),
    ("GGG", "JPY"), ("HHH", None),
]


def _side(constructor, rnd, ticker, before, after):
    close = {(t, d): c for t, d, c in BARS}
    return (
        "f1", 2026, rnd, constructor, ticker, f"Race {rnd}", D(2026, 4, 1), 1,
        before, close.get((ticker, before)) if before else None,
        after, close.get((ticker, after)) if after else None,
    )


SIDES = [
    _side("ferrari", 1, "AAA", FRI, MON),
    _side("rb", 1, "AAA", FRI, MON),  # a ticker shared by two teams
    _side("ferrari", 1, "BBB", FRI, MON),
    _side("rb", 1, "FFF", FRI, MON),
    _side("rb", 1, "GGG", FRI, MON),
    _side("rb", 1, "HHH", FRI, MON),
    _side("rb", 1, "III", FRI, MON),
    _side("mclaren", 2, "AAA", TUE, WED),  # a second span of the same currency
    _side("mclaren", 2, "CCC", TUE, WED),
    _side("mclaren", 2, "BBB", TUE, None),  # no after side: not a mart row
]

SIDES_SCHEMA = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("constructor", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("race_name", T.StringType()),
        T.StructField("race_date", T.DateType()),
        T.StructField("best_position", T.IntegerType()),
        T.StructField("before_date", T.DateType()),
        T.StructField("before_close", T.DoubleType()),
        T.StructField("after_date", T.DateType()),
        T.StructField("after_close", T.DoubleType()),
    ]
)


def _change(before, after):
    if before is None or after is None or before == 0:
        return None
    return (after - before) / before


def brute_force() -> list[tuple]:
    """Every mart row paired with every other ticker of its currency."""
    close = {(t, d): c for t, d, c in BARS}
    currency = dict(CURRENCIES)
    out = []
    for s in SIDES:
        series, season, rnd, team, ticker, name, race_date, _, bd, bc, ad, ac = s
        if bd is None or ad is None:
            continue
        cur = currency.get(ticker)
        own = _change(bc, ac)
        pct = None if own is None else own * 100
        peers = []
        if cur is not None:
            for t, c in currency.items():
                if c == cur and t != ticker:
                    r = _change(close.get((t, bd)), close.get((t, ad)))
                    if r is not None:
                        peers.append(r)
        bench = sum(peers) / len(peers) * 100 if peers else None
        abnormal = None if pct is None or bench is None else pct - bench
        out.append((series, season, team, rnd, name, race_date, ticker, cur, bd, ad, pct, len(peers), bench, abnormal))
    return out


def test_market_adjusted_changes_equal_brute_force(spark):
    sides = spark.createDataFrame(SIDES, SIDES_SCHEMA)
    bars = spark.createDataFrame(BARS, "ticker string, trading_date date, close double")
    currencies = spark.createDataFrame(CURRENCIES, "ticker string, currency string")
    got = models.market_adjusted_changes(sides, bars, currencies)
    assert got.columns == models.ABNORMAL_COLUMNS
    expected = brute_force()
    assert compare_rows([tuple(r) for r in got.collect()], expected) == []
    by_key = {(r[2], r[3], r[6]): r for r in expected}
    assert by_key[("ferrari", 1, "AAA")][11] == 2  # BBB and CCC; DDD, EEE and FFF have no usable change
    assert by_key[("rb", 1, "GGG")][11] == 0 and by_key[("rb", 1, "GGG")][12] is None
    assert by_key[("rb", 1, "HHH")][11] == 0 and by_key[("rb", 1, "III")][7] is None
