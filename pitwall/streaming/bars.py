"""Streaming ingest of landed price bars into a de-duplicated daily bar table.

Bars arrive in micro-batches in any split and any order, including re-fetches
months later.  Each batch is reduced to its latest version per (ticker,
trading day) and max-merged into the stored table: the trading days the
batch touches are rewritten as the latest of the stored and the new
versions.  "Latest" is the order of :func:`pitwall.sources.prices.dedupe_price_bars`
(greatest ``fetched_at``, then the values), and max is idempotent and
order-free, so a replayed batch (``foreachBatch`` runs at least once) or a
restart from the checkpoint neither loses nor doubles a bar, and the final
table equals ``dedupe_price_bars`` over everything that landed.

No streaming state store is used: the bar table is the state, partitioned by
trading month so a batch rewrites only the months it carries (a month holds
one bar per ticker and trading day, so its size is bounded by the number of
tickers, not by how often bars were delivered).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators.latest import latest_by_key
from pitwall.plans.warehouse import Warehouse, materialize, within_bounds
from pitwall.sources import prices

DAILY_BARS = "price_bars_daily"
BAR_ORDER = ["fetched_at", "close", "open", "high", "low", "volume"]


def read_bar_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed bar files (a folder or a glob) as a stream with the bar schema."""
    reader = spark.readStream.schema(schemas.PRICE_BARS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("trading_month", F.trunc("trading_date", "month"))


def merge_bars(wh: Warehouse, batch: DataFrame) -> DataFrame:
    """Max-merge landed bars into the daily bar table; returns the trading days touched."""
    fresh = materialize(prices.dedupe_price_bars(batch))
    days = fresh.select("trading_date").distinct()
    if not wh.exists(DAILY_BARS):
        wh.replace(DAILY_BARS, _with_month(fresh))
        return days
    months = _with_month(days).select("trading_month").distinct()
    stored = within_bounds(wh.read(DAILY_BARS), months).join(months, on="trading_month", how="left_semi").select(*prices.DEDUPED_COLUMNS)
    merged = latest_by_key(
        stored.unionByName(fresh),
        keys=["ticker", "trading_date"],
        order=BAR_ORDER,
        payload=[*prices.PRICE_COLUMNS, "fetched_at"],
    ).select(*prices.DEDUPED_COLUMNS)
    wh.overwrite_partitions(DAILY_BARS, materialize(_with_month(merged)))
    return days


def ingest_bar_stream(
    spark: SparkSession,
    wh: Warehouse,
    source: str,
    checkpoint_location: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the bar stream over everything landed so far and return the daily bar table.

    Uses an ``availableNow`` trigger: all landed files are processed in
    micro-batches and the query stops; schedule it again to take in later
    files.  Progress is kept in ``checkpoint_location``.
    """
    query = (
        read_bar_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(lambda batch, _epoch: merge_bars(wh, batch))
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not wh.exists(DAILY_BARS):
        return spark.createDataFrame([], schemas.DEDUPED_BARS)
    return wh.read(DAILY_BARS, schemas.DEDUPED_BARS)
