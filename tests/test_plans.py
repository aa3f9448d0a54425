"""Plan shape: no Python in the hot path, no Cartesian product, pushdown and pruning reach the scan."""

from __future__ import annotations

from pitwall import jobs
from pitwall.operators.ranking import global_row_number
from pyspark.sql import functions as F

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_mart_plan_is_jvm_only_and_has_no_cross_product(spark, data_dir):
    for name in ["ticker_variation", "missing_price_windows", "flatten_prices", "price_uniqueness_check", "sponsor_leaderboard"]:
        plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
        assert not [f for f in FORBIDDEN if f in plan], name


def test_filters_and_columns_reach_the_parquet_scan(spark, data_dir):
    df = jobs.scan_prices(spark, str(data_dir / "sf0.001"), "CUYZ", "2020-01-01", "2021-01-01")
    plan = _plan(df)
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "EqualTo(ticker,CUYZ)" in pushed and "GreaterThanOrEqual(ts," in pushed and "LessThan(ts," in pushed
    days_plan = _plan(jobs.trading_date(spark, str(data_dir / "sf0.001")))
    # trading days need three of the nine bar columns; the scan reads only those
    assert "ReadSchema: struct<ticker:string,ts:timestamp,tz:string>" in days_plan


def test_global_row_number_matches_sorted_order(spark):
    rows = [(i % 7, None if i % 5 == 0 else float(i % 11), f"k{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "g int, v double, k string").repartition(9)
    order = [F.col("v").desc_nulls_last(), F.col("k").asc()]
    ranked = sorted((r["rank"], r.k) for r in global_row_number(df, order).collect())
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[2]))
    assert [k for _, k in ranked] == [r[2] for r in expected]
    assert [n for n, _ in ranked] == list(range(1, 201))
