"""Streaming jobs over landed files split into micro-batches, with a restart in between."""

from __future__ import annotations

import datetime as dt
import uuid

import pyarrow as pa
import pyarrow.parquet as pq

from pitwall import schemas
from pitwall.plans.warehouse import Warehouse
from pitwall.session import new_run_folder
from pitwall.sources import prices
from pitwall.streaming.bars import ingest_bar_stream
from pitwall.streaming.variation import run_variation_stream
from pitwall.testing import compare_rows
from tests import golden

_ARROW = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def _land(folder, name: str, schema, rows) -> None:
    """Write landed rows as one Parquet file, as a feed would drop it."""
    fields = [(f.name, _ARROW[f.dataType.simpleString()]) for f in schema.fields]
    cols = {n: [r[i] for r in rows] for i, (n, _) in enumerate(fields)}
    table = pa.table({n: pa.array(cols[n], type=t) for n, t in fields})
    pq.write_table(table, folder / f"{name}.parquet")


def _warehouse(spark) -> Warehouse:
    name = "s_" + uuid.uuid4().hex[:10]
    return Warehouse.create(spark, name, new_run_folder(spark, name))


def test_bar_stream_equals_batch_dedupe_across_batches_and_restart(spark, tmp_path):
    later = golden.FETCHED + dt.timedelta(days=30)
    refetched = golden.bar_rows([("AAA", "2026-03-09", 111.0), ("BBB.T", "2026-03-10", 251.0)], later)
    base = golden.bar_rows()
    # the re-fetch lands first, then the original delivery twice (a stored-twice response)
    _land(tmp_path, "price_bars_1", schemas.PRICE_BARS, refetched)
    _land(tmp_path, "price_bars_2", schemas.PRICE_BARS, base[:7])
    wh = _warehouse(spark)
    checkpoint = new_run_folder(spark, "cp")
    source = str(tmp_path / "price_bars*.parquet")
    ingest_bar_stream(spark, wh, source, checkpoint, files_per_batch=1)
    _land(tmp_path, "price_bars_3", schemas.PRICE_BARS, base[5:] + base[:2])
    got = ingest_bar_stream(spark, wh, source, checkpoint, files_per_batch=1)
    every = spark.createDataFrame(refetched + base, schemas.PRICE_BARS)
    want = golden.rows(prices.dedupe_price_bars(every))
    assert compare_rows(golden.rows(got), want) == []
    closes = {(r.ticker, str(r.trading_date)): r.close for r in got.collect()}
    assert closes[("AAA", "2026-03-09")] == 111.0 and closes[("BBB.T", "2026-03-10")] == 251.0


def test_variation_stream_reaches_the_batch_mart(spark, tmp_path):
    payloads = golden.payload_rows()
    early = golden.bar_rows([c for c in golden.CLOSES if c[1] <= "2026-03-08"])
    late = golden.bar_rows([c for c in golden.CLOSES if c[1] > "2026-03-08"])
    teams = spark.createDataFrame(golden.TEAMS, schemas.TEAM_NAMES)
    links = spark.createDataFrame(golden.SPONSORS, schemas.SPONSOR_LINKS)
    _land(tmp_path, "race_payloads_1", schemas.RACE_PAYLOADS, payloads[:2])
    _land(tmp_path, "price_bars_1", schemas.PRICE_BARS, early)
    wh = _warehouse(spark)
    checkpoint = new_run_folder(spark, "cp")
    p_src, b_src = str(tmp_path / "race_payloads*.parquet"), str(tmp_path / "price_bars*.parquet")
    first = run_variation_stream(spark, wh, p_src, b_src, teams, links, checkpoint, files_per_batch=1)
    assert first.count() == 0  # round 1 has no post-race bar yet
    # an older fetch of round 2 lands after the newer one and is ignored; later bars complete round 1
    entries = [(d, c, p) for r, d, c, p in golden.RESULTS if r == "2"]
    stale = (40, golden.SERIES, "results", 2026, 2, dt.datetime(2026, 4, 1, tzinfo=golden.UTC), 200,
             golden.results_body("2", [(d, c, "20") for d, c, _ in entries]))
    _land(tmp_path, "race_payloads_2", schemas.RACE_PAYLOADS, payloads[2:])
    _land(tmp_path, "race_payloads_3", schemas.RACE_PAYLOADS, [stale])
    _land(tmp_path, "price_bars_2", schemas.PRICE_BARS, late)
    got = run_variation_stream(spark, wh, p_src, b_src, teams, links, checkpoint, files_per_batch=1)
    assert compare_rows(golden.rows(got), golden.EXPECTED_MART) == []
