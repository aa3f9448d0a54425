"""Warehouse loads: equal results by any route, idempotent reruns, late data taken in."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.plans import ingest, loads, models
from pitwall.plans.warehouse import Warehouse
from pitwall.session import checkpoint_root, new_run_folder
from pitwall.sources import payloads, prices
from pitwall.sources.tables import read_inputs
from pitwall.testing import compare_rows
from tests import golden


def _warehouse(spark) -> Warehouse:
    name = "t_" + uuid.uuid4().hex[:10]
    return Warehouse.create(spark, name, new_run_folder(spark, name))


def _table(wh: Warehouse, name: str) -> list[tuple]:
    schema = {"raw_race_results": schemas.RAW_RACE_RESULTS, "raw_ticker_data": schemas.RAW_TICKER_DATA}[name]
    return golden.rows(wh.read(name, schema))


def test_full_reload_loads_completed_rounds_only(spark):
    wh = _warehouse(spark)
    mart = loads.full_reload(wh, golden.inputs(spark), as_of="2026-03-20")
    want = [r for r in golden.EXPECTED_MART if r[3] <= 2]
    assert compare_rows(golden.rows(mart), want) == []
    assert {"payload_quarantine", "missing_price_windows", "stg_race_results", "ticker_variation"} <= {
        t.name for t in spark.catalog.listTables(wh.database)
    }


def test_incremental_equals_full_and_rerun_changes_nothing(spark):
    inp = golden.inputs(spark)
    wh = _warehouse(spark)
    loads.full_reload(wh, inp, as_of="2026-03-20")
    first = golden.rows(loads.incremental_load(wh, inp, as_of="2026-06-30"))
    raw_after_first = _table(wh, "raw_ticker_data")
    second = golden.rows(loads.incremental_load(wh, inp, as_of="2026-06-30"))
    assert compare_rows(first, golden.EXPECTED_MART) == []
    assert compare_rows(second, golden.EXPECTED_MART) == []
    assert compare_rows(_table(wh, "raw_ticker_data"), raw_after_first) == []
    assert len(_table(wh, "raw_race_results")) == len(golden.RESULTS)


def test_incremental_from_empty_warehouse_is_a_full_load(spark):
    wh = _warehouse(spark)
    mart = loads.incremental_load(wh, golden.inputs(spark), as_of="2026-06-30")
    assert compare_rows(golden.rows(mart), golden.EXPECTED_MART) == []


def test_no_completed_race_is_a_no_op(spark):
    wh = _warehouse(spark)
    mart = loads.incremental_load(wh, golden.inputs(spark), as_of="2026-01-01")
    assert mart.count() == 0
    assert not wh.exists("raw_race_results")


def test_lookback_takes_in_late_post_race_bars(spark):
    early_bars = golden.bar_rows([c for c in golden.CLOSES if c[1] <= "2026-03-08"])
    wh = _warehouse(spark)
    first = loads.full_reload(wh, golden.inputs(spark, bars=early_bars), as_of="2026-03-09")
    assert first.count() == 0
    inp = golden.inputs(spark)
    assert loads.incremental_load(wh, inp, as_of="2026-03-09").count() == 0
    reloaded = loads.reload_recent_rounds(wh, inp, as_of="2026-03-09", lookback=1)
    want = [r for r in golden.EXPECTED_MART if r[3] == 1]
    assert compare_rows(golden.rows(reloaded), want) == []
    again = loads.reload_recent_rounds(wh, inp, as_of="2026-06-30", lookback=2)
    assert compare_rows(golden.rows(again), golden.EXPECTED_MART) == []
    assert len(_table(wh, "raw_race_results")) == len(golden.RESULTS)


def test_append_by_round_is_idempotent(spark):
    inp = golden.inputs(spark)
    rows = models.results_from_payloads(inp.race_payloads)
    wh = _warehouse(spark)
    loads.write_replace(wh, inp, rows.where(F.col("round") == "1"))
    later = rows.where(F.col("round") != "1")
    loads.append_rounds(wh, inp, later)
    once = _table(wh, "raw_ticker_data")
    loads.append_rounds(wh, inp, later)
    assert compare_rows(_table(wh, "raw_race_results"), golden.rows(rows)) == []
    assert compare_rows(_table(wh, "raw_ticker_data"), once) == []
    assert len(once) == 22


def test_upsert_keeps_latest_response_whatever_the_order(spark):
    payloads = golden.payload_rows()
    entries = [(drv, con, pos) for r, drv, con, pos in golden.RESULTS if r == "2"]
    revised = [(d, c, "5" if d == "d3" else p) for d, c, p in entries]
    payloads.append((50, golden.SERIES, "results", 2026, 2, dt.datetime(2026, 5, 1, tzinfo=golden.UTC), 200, golden.results_body("2", revised)))
    responses = spark.createDataFrame(payloads, schemas.RACE_PAYLOADS)
    newer = responses.where(F.col("response_id") == 50)
    older = responses.where(F.col("response_id") != 50)
    expected = golden.rows(models.results_from_payloads(responses))
    for batches in ([older, newer], [newer, older, newer]):
        wh = _warehouse(spark)
        for b in batches:
            final = loads.upsert_race_results(wh, b)
        got = golden.rows(final)
        assert compare_rows(got, expected) == []
        assert ("s01", "2026", "2", "Beta GP", "2026-03-14", "d3", "rb", "5") in got


def test_full_equals_incremental_on_landed_tables(spark, data_dir):
    inp = read_inputs(spark, str(data_dir / "sf0.001"))
    full = loads.full_reload(_warehouse(spark), inp, as_of="2026-06-30")
    wh = _warehouse(spark)
    loads.full_reload(wh, inp, as_of="2025-06-30")
    inc = loads.incremental_load(wh, inp, as_of="2026-06-30")
    assert compare_rows(golden.rows(inc), golden.rows(full)) == []
    direct = models.ticker_variation(inp)
    done = direct.where((F.col("season") < 2026) | (F.col("race_date") <= dt.date(2026, 6, 30)))
    assert full.count() <= done.count()


def _stopped(*args, **kwargs):
    raise RuntimeError("stopped")


def test_a_stopped_load_is_finished_by_the_next(spark, monkeypatch):
    inp = golden.inputs(spark)
    wh = _warehouse(spark)
    loads.full_reload(wh, inp, as_of="2026-03-20")
    with monkeypatch.context() as patch:
        patch.setattr(loads, "refresh_models", _stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            loads.incremental_load(wh, inp, as_of="2026-06-30")
    resumed = loads.incremental_load(wh, inp, as_of="2026-06-30")
    assert compare_rows(golden.rows(resumed), golden.EXPECTED_MART) == []


@pytest.mark.parametrize("writes", [1, 2, 6, 9])
def test_a_full_reload_stopped_between_writes_is_finished_by_the_next_load(spark, monkeypatch, writes):
    wh = _warehouse(spark)
    loads.full_reload(wh, golden.inputs(spark), as_of="2026-03-20")
    # Re-adjusted closes, made up for the test, land before the reload.
    revised = [*golden.bar_rows(), *golden.bar_rows([("AAA", "2026-03-09", 105.0)], golden.FETCHED + dt.timedelta(days=1))]
    inp = golden.inputs(spark, bars=revised)
    left, write = [writes], Warehouse.replace

    def stopping(self, table, df):
        if not left[0]:
            raise RuntimeError("stopped")
        left[0] -= 1
        write(self, table, df)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "replace", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            loads.full_reload(wh, inp, as_of="2026-03-20")
    resumed = loads.incremental_load(wh, inp, as_of="2026-06-30")
    expected = [(*r[:9], 105.0, 5.0) if (r[3], r[7]) == (1, "AAA") else r for r in golden.EXPECTED_MART]
    assert compare_rows(golden.rows(resumed), expected) == []


def test_a_finished_load_leaves_no_copies(spark):
    def copies():
        root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(checkpoint_root(spark))
        files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return {f.getPath().getName() for f in files.listStatus(root) if f.getPath().getName().startswith("stage-")}

    before = copies()
    wh = _warehouse(spark)
    loads.full_reload(wh, golden.inputs(spark), as_of="2026-03-20")
    mart = loads.incremental_load(wh, golden.inputs(spark), as_of="2026-06-30")
    assert copies() == before
    assert compare_rows(golden.rows(mart), golden.EXPECTED_MART) == []


def test_loading_a_round_reads_only_bars_near_its_date(spark, data_dir):
    inp = read_inputs(spark, str(data_dir / "sf0.001"))
    race = ingest.race_team_pairs(models.results_from_payloads(inp.race_payloads)).orderBy(F.desc("race_date")).limit(1)
    day = race.first().race_date
    near = ingest.bars_near_races(inp.price_bars, race)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(near._jdf.queryExecution(), "formatted")
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "GreaterThanOrEqual(ts," in pushed and "LessThan(ts," in pushed
    first, last = near.agg(F.min("ts"), F.max("ts")).first()
    assert day - dt.timedelta(days=10) < first.date() <= last.date() < day + dt.timedelta(days=12)
    assert ingest.bars_near_races(inp.price_bars, race.limit(0)).count() == 0


def test_a_round_revised_to_an_empty_list_loses_its_rows(spark):
    inp = golden.inputs(spark)
    wh = _warehouse(spark)
    loads.full_reload(wh, inp, as_of="2026-06-30")
    last = inp.race_payloads.where("lower(trim(endpoint)) = 'results' and status = 200").orderBy(F.desc("round"), F.desc("fetched_at")).limit(1)
    empty = last.withColumns({
        "response_id": F.lit(99_999).cast("bigint"),
        "fetched_at": F.expr("fetched_at + interval 1 year"),
        "body": F.lit('{"MRData": {"RaceTable": {"Races": []}}}'),
    })
    revised = replace(inp, race_payloads=inp.race_payloads.unionByName(empty.select(*inp.race_payloads.columns)))
    reloaded = golden.rows(loads.reload_recent_rounds(wh, revised, as_of="2026-06-30", lookback=1))
    expected = _warehouse(spark)
    assert compare_rows(reloaded, golden.rows(loads.full_reload(expected, revised, as_of="2026-06-30"))) == []
    assert len(reloaded) < len(golden.EXPECTED_MART)
    for table in ("raw_race_results", "raw_ticker_data"):
        assert compare_rows(_table(wh, table), _table(expected, table)) == []


def test_merge_empties_partitions_and_leaves_the_others_files(spark):
    wh = _warehouse(spark)
    columns = "round int, note string, series string, season int"
    rows = [(1, "a", "it's", 2024), (1, "b", "x", 2024), (1, "c", "x", None), (2, "d", "x", 2025), (1, "e", "y", 2025)]
    wh.replace("stg_race_results", spark.createDataFrame(rows, columns))
    files = lambda: {r.f for r in wh.read("stg_race_results").where("series = 'y'").select(F.input_file_name().alias("f")).collect()}
    before = files()
    replaced = spark.createDataFrame([("it's", 2024, 1), ("x", 2025, 2), ("x", 2024, 7)], "series string, season int, round int")
    new = spark.createDataFrame([(2, "new", "x", 2025)], columns)
    for _ in range(2):
        wh.merge("stg_race_results", new, replaced, keys=["series", "season", "round"])
        stored = {tuple(r) for r in wh.read("stg_race_results").select("round", "note", "series", "season").collect()}
        assert stored == {(1, "b", "x", 2024), (1, "c", "x", None), (2, "new", "x", 2025), (1, "e", "y", 2025)}
    assert files() == before
    without_season = spark.createDataFrame([("x", None, 1)], "series string, season int, round int")
    wh.merge("stg_race_results", new.limit(0), without_season, keys=["series", "season", "round"])
    assert {r.note for r in wh.read("stg_race_results").collect()} == {"b", "new", "e"}


def test_merge_keeps_other_partitions_whatever_the_session_overwrites(spark):
    wh = _warehouse(spark)
    rows = [("a", "2025", "1", "Race", "2025-03-08", "d", "t", "1"), ("a", "2026", "1", "Race", "2026-03-08", "d", "t", "1")]
    wh.replace("raw_race_results", spark.createDataFrame(rows, schemas.RAW_RACE_RESULTS))
    later = spark.createDataFrame([("a", "2026", "2", "Race", "2026-03-15", "d", "t", "1")], schemas.RAW_RACE_RESULTS)
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "static")
    try:
        wh.merge("raw_race_results", later, later, keys=["series", "season", "round"])
        assert spark.conf.get(setting) == "static"
    finally:
        spark.conf.set(setting, before)
    assert sorted((r.season, r.round) for r in wh.read("raw_race_results").collect()) == [("2025", "1"), ("2026", "1"), ("2026", "2")]


def test_a_load_validates_the_responses_once(spark, monkeypatch):
    calls = []
    validate = payloads.with_validation
    monkeypatch.setattr(payloads, "with_validation", lambda landed: calls.append(1) or validate(landed))
    wh = _warehouse(spark)
    loads.full_reload(wh, golden.inputs(spark), as_of="2026-03-20")
    assert len(calls) == 1
    loads.incremental_load(wh, golden.inputs(spark), as_of="2026-06-30")
    assert len(calls) == 2


def test_rebuilding_staged_bars_shuffles_no_rows(spark, monkeypatch):
    wh = _warehouse(spark)
    loads.write_replace(wh, golden.inputs(spark))
    shuffled = []
    cluster = Warehouse._clustered
    monkeypatch.setattr(Warehouse, "_clustered", staticmethod(lambda df, table: shuffled.append(table) or cluster(df, table)))
    for _ in range(2):
        assert compare_rows(golden.rows(loads.materialize_models(wh)), golden.EXPECTED_MART) == []
    assert "stg_race_results" in shuffled and "stg_ticker_data" not in shuffled


def test_windows_with_bars_equal_the_joined_and_the_missing_windows(spark):
    days = spark.range(80).select(F.expr("date_add(date'1969-12-10', cast(id as int))").alias("race_date"))
    requests = days.select(F.lit("f").alias("series"), F.lit(1969).alias("season"), F.lit(1).alias("round"), "race_date", F.lit("t").alias("constructor"), F.explode(F.array(F.lit("A"), F.lit("B"))).alias("ticker"))
    bars = spark.range(140).select(F.lit("A").alias("ticker"), F.expr("date_add(date'1969-11-10', cast(id as int))").alias("trading_date"), *[F.lit(1.0).alias(c) for c in prices.PRICE_COLUMNS])
    windows = ingest.windows_with_bars(requests, bars)
    joined = ingest.event_window_join(requests, bars)
    assert windows.where("ticker = 'A'").select(*joined.columns).exceptAll(joined).isEmpty()
    assert joined.exceptAll(windows.select(*joined.columns)).isEmpty()
    assert windows.where("ticker = 'B'").where("trading_date is null").count() == windows.where("ticker = 'B'").count() == 80
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(windows._jdf.queryExecution(), "formatted")
    assert "sequence(" not in plan
