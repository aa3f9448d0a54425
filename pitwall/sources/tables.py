"""Reading the four landed input tables with their explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pitwall import schemas


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table (``<folder>/<name>.parquet``) with its declared schema.

    The explicit schema keeps types stable and lets the Parquet reader prune
    columns and push filters down to the scan.
    """
    schema = schemas.INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """The landed inputs of one event study."""

    race_payloads: DataFrame
    team_names: DataFrame
    sponsor_links: DataFrame
    price_bars: DataFrame


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Read all four landed tables from one folder."""
    return Inputs(
        race_payloads=read_input(spark, folder, "race_payloads"),
        team_names=read_input(spark, folder, "team_names"),
        sponsor_links=read_input(spark, folder, "sponsor_links"),
        price_bars=read_input(spark, folder, "price_bars"),
    )
