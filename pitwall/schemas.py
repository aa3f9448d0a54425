"""Explicit schemas of the landed inputs, the warehouse tables and the payload bodies.

Every read passes one of these, so a file with a drifting schema fails or is
projected instead of being inferred differently from run to run.
"""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------- landed inputs

RACE_PAYLOADS = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("series", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

TEAM_NAMES = T.StructType(
    [
        T.StructField("constructor_id", T.StringType()),
        T.StructField("constructor_name", T.StringType()),
        T.StructField("series", T.StringType()),
        T.StructField("nationality", T.StringType()),
    ]
)

#: The six columns of the curated sponsor list, in header order.
SPONSOR_COLUMNS = ["constructor", "sponsor", "ticker", "exchange", "quote_ticker", "currency"]
SPONSOR_LINKS = T.StructType([T.StructField(c, T.StringType()) for c in SPONSOR_COLUMNS])

PRICE_BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("tz", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

INPUT_SCHEMAS = {
    "race_payloads": RACE_PAYLOADS,
    "team_names": TEAM_NAMES,
    "sponsor_links": SPONSOR_LINKS,
    "price_bars": PRICE_BARS,
}

# ---------------------------------------------------------------- payload bodies

#: One element of ``MRData.RaceTable.Races``; only the fields the jobs read.
RACE_ELEMENT = (
    "struct<season:string,round:string,raceName:string,date:string,"
    "Results:array<struct<position:string,Driver:struct<driverId:string>,"
    "Constructor:struct<constructorId:string>>>>"
)
RACES_LIST = f"array<{RACE_ELEMENT}>"
CONSTRUCTORS_LIST = "array<struct<constructorId:string,name:string>>"

#: JSON path of the list each endpoint promises.
LIST_PATH = {
    "races": "$.MRData.RaceTable.Races",
    "results": "$.MRData.RaceTable.Races",
    "constructors": "$.MRData.ConstructorTable.Constructors",
}

# ---------------------------------------------------------------- warehouse tables

RAW_RACE_RESULTS = T.StructType(
    [
        T.StructField(c, T.StringType())
        for c in ["series", "season", "round", "race_name", "date", "driver", "constructor", "position"]
    ]
)

RAW_TICKER_DATA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("constructor", T.StringType()),
        T.StructField("race_date", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

STG_RACE_RESULTS = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("race_name", T.StringType()),
        T.StructField("race_date", T.DateType()),
        T.StructField("driver", T.StringType()),
        T.StructField("constructor", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ]
)

STG_TICKER_DATA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("constructor", T.StringType()),
        T.StructField("race_date", T.DateType()),
        T.StructField("ticker_date", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("ticker_open", T.DoubleType()),
        T.StructField("ticker_close", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

TICKER_VARIATION = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("constructor", T.StringType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("race_name", T.StringType()),
        T.StructField("race_date", T.DateType()),
        T.StructField("best_position", T.IntegerType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("before_close", T.DoubleType()),
        T.StructField("after_close", T.DoubleType()),
        T.StructField("price_change_pct", T.DoubleType()),
    ]
)

DEDUPED_BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("trading_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)


def column_names(schema: T.StructType) -> list[str]:
    """Field names of a schema, in order."""
    return [f.name for f in schema.fields]
