"""Keep the price-change mart current while results responses and price bars land as streams.

Both landed streams are read as one (a union with a ``kind`` column), so
each micro-batch is handled in one place and in order:

1. its bars are max-merged into the daily bar table (:mod:`.bars`);
2. its responses are merged into the raw results table, a round at a time,
   keeping the latest valid response per round;
3. the rounds it can change are recomputed in full and replace their mart
   rows: the rounds whose results it replaced, and the stored rounds whose
   business-day window holds a trading day it carries bars for.

A late post-race bar therefore completes a row that lacked its after side, a
revised result or re-fetched bar replaces the earlier row, and a row whose
side a revision removed disappears with its round's rewrite.  Every step is
an idempotent merge, so a replayed batch or a restart from the checkpoint
gives the same tables; after the streams are drained the mart equals the
batch mart over the same landed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.functions import dates
from pitwall.plans import loads, models
from pitwall.plans.warehouse import RAW_RACE_RESULTS, TICKER_VARIATION_LIVE, Warehouse, materialize
from pitwall.streaming.bars import DAILY_BARS, merge_bars

PAYLOAD = "payload"
BAR = "bar"
ROUND_KEYS = ["series", "season", "round"]

_PAYLOAD_COLUMNS = schemas.column_names(schemas.RACE_PAYLOADS)
_BAR_COLUMNS = schemas.column_names(schemas.PRICE_BARS)


def read_landed_streams(
    spark: SparkSession, payload_source: str, bar_source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Landed responses and bars as one stream, tagged by ``kind``."""

    def reader(schema):
        r = spark.readStream.schema(schema)
        return r.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else r

    responses = reader(schemas.RACE_PAYLOADS).parquet(payload_source).withColumn("kind", F.lit(PAYLOAD))
    bars = reader(schemas.PRICE_BARS).parquet(bar_source).withColumn("kind", F.lit(BAR))
    return responses.unionByName(bars, allowMissingColumns=True)


def _stored_rounds(wh: Warehouse) -> DataFrame:
    raw = wh.read(RAW_RACE_RESULTS, schemas.RAW_RACE_RESULTS)
    return (
        raw.select(
            "series",
            dates.parse_int("season").alias("season"),
            dates.parse_int("round").alias("round"),
            dates.parse_iso_date("date").alias("race_date"),
        )
        .where(F.col("season").isNotNull() & F.col("round").isNotNull() & F.col("race_date").isNotNull())
        .distinct()
    )


def rounds_touched_by_days(wh: Warehouse, days: DataFrame) -> DataFrame:
    """Stored rounds whose price window holds one of ``days`` (column ``trading_date``)."""
    rounds = _stored_rounds(wh)
    window = rounds.select(*ROUND_KEYS, F.explode(dates.window_days("race_date")).alias("trading_date"))
    return window.join(days, on="trading_date", how="left_semi").select(*ROUND_KEYS).distinct()


def refresh_rounds(wh: Warehouse, rounds: DataFrame, team_names: DataFrame, sponsor_links: DataFrame) -> None:
    """Recompute the mart rows of ``rounds`` (integer keys) and replace them in the live mart."""
    rounds = materialize(rounds.distinct())
    raw = wh.read(RAW_RACE_RESULTS, schemas.RAW_RACE_RESULTS)
    results = loads.results_of_rounds(raw, rounds)
    bars = wh.read(DAILY_BARS, schemas.DEDUPED_BARS)
    mart = models.ticker_variation_from_results(results, team_names, sponsor_links, bars)
    wh.merge(TICKER_VARIATION_LIVE, mart, rounds, keys=ROUND_KEYS)


def process_batch(wh: Warehouse, batch: DataFrame, team_names: DataFrame, sponsor_links: DataFrame) -> None:
    """Handle one micro-batch of the landed streams (bars first, then responses, then the mart)."""
    batch = materialize(batch)
    bars = batch.where(F.col("kind") == BAR).select(*_BAR_COLUMNS)
    responses = batch.where(F.col("kind") == PAYLOAD).select(*_PAYLOAD_COLUMNS)
    days = merge_bars(wh, bars)
    replaced = loads.merge_results_responses(wh, responses).select(
        "series", F.col("season").cast("int").alias("season"), F.col("round").cast("int").alias("round")
    )
    if not wh.exists(RAW_RACE_RESULTS):
        return
    touched = replaced.unionByName(rounds_touched_by_days(wh, days))
    refresh_rounds(wh, touched, team_names, sponsor_links)


def run_variation_stream(
    spark: SparkSession,
    wh: Warehouse,
    payload_source: str,
    bar_source: str,
    team_names: DataFrame,
    sponsor_links: DataFrame,
    checkpoint_location: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Drain the landed streams (``availableNow``) and return the live mart."""
    query = (
        read_landed_streams(spark, payload_source, bar_source, files_per_batch)
        .writeStream.foreachBatch(lambda batch, _epoch: process_batch(wh, batch, team_names, sponsor_links))
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not wh.exists(TICKER_VARIATION_LIVE):
        return spark.createDataFrame([], schemas.TICKER_VARIATION)
    return wh.read(TICKER_VARIATION_LIVE, schemas.TICKER_VARIATION)
