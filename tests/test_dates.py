"""Business-day offsets against pandas, and exchange-local trading days."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitwall.functions import dates


def _offsets(spark, days: list[dt.date], n: int) -> list[tuple]:
    df = spark.createDataFrame([(d,) for d in days], "d date")
    out = df.select("d", dates.business_days_before("d", n).alias("b"), dates.business_days_after("d", n).alias("a"))
    return sorted(tuple(r) for r in out.collect())


@settings(max_examples=8, deadline=None)
@given(
    start=st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2040, 1, 1)),
    n=st.integers(min_value=1, max_value=12),
)
def test_business_days_match_pandas(spark, start, n):
    days = [start + dt.timedelta(days=i) for i in range(21)]
    got = _offsets(spark, days, n)
    want = sorted(
        (d, (pd.Timestamp(d) - pd.offsets.BDay(n)).date(), (pd.Timestamp(d) + pd.offsets.BDay(n)).date())
        for d in days
    )
    assert got == want


def test_window_examples(spark):
    cases = {
        dt.date(2026, 3, 8): (dt.date(2026, 3, 2), dt.date(2026, 3, 16)),
        dt.date(2026, 3, 14): (dt.date(2026, 3, 9), dt.date(2026, 3, 23)),
        dt.date(2026, 4, 1): (dt.date(2026, 3, 25), dt.date(2026, 4, 9)),
        dt.date(2026, 3, 6): (dt.date(2026, 2, 27), dt.date(2026, 3, 16)),
    }
    df = spark.createDataFrame([(d,) for d in cases], "d date")
    got = {r.d: (r.s, r.e) for r in df.select("d", dates.window_start("d").alias("s"), dates.window_end("d").alias("e")).collect()}
    assert got == cases
    sizes = df.select(F.size(dates.window_days("d")).alias("n")).collect()
    assert max(r.n for r in sizes) <= 17


def test_trading_date_follows_exchange_zone(spark):
    rows = []
    for zone, day in [
        ("Asia/Tokyo", dt.date(2026, 3, 2)),
        ("America/New_York", dt.date(2026, 7, 6)),
        ("America/New_York", dt.date(2026, 1, 5)),
        ("Europe/London", dt.date(2026, 3, 30)),
        ("Asia/Kolkata", dt.date(2026, 10, 1)),
    ]:
        instant = dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(zone)).astimezone(dt.timezone.utc)
        rows.append((instant, zone, day))
    df = spark.createDataFrame(rows, "ts timestamp, tz string, want date")
    got = df.select(dates.local_date("ts", "tz").alias("d"), "want").collect()
    assert all(r.d == r.want for r in got)


def test_trading_date_does_not_depend_on_session_zone(spark):
    instant = dt.datetime(2026, 3, 1, 15, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant, "Asia/Tokyo")], "ts timestamp, tz string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = df.select(dates.local_date("ts", "tz").alias("d")).collect()[0].d
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.date(2026, 3, 2)


def test_parsers_ignore_spaces_and_reject_junk(spark):
    df = spark.createDataFrame([(" 7 ", "2026-03-08 "), ("NC", "08/03/2026"), (None, None)], "n string, d string")
    got = [tuple(r) for r in df.select(dates.parse_int("n"), dates.parse_iso_date("d")).collect()]
    assert got == [(7, dt.date(2026, 3, 8)), (None, None), (None, None)]
