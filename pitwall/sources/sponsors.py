"""The curated team-to-sponsor list.

It is read as the hand-maintained seed it is: all six columns as strings,
values unchanged (no trimming, case kept, repeats kept), so tickers that are
all digits keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import schemas


def check_sponsor_header(columns: list[str]) -> None:
    """Raise ``ValueError`` unless ``columns`` is exactly the six-column sponsor header."""
    if list(columns) != schemas.SPONSOR_COLUMNS:
        raise ValueError(
            f"sponsor list must have the columns {schemas.SPONSOR_COLUMNS}, got {list(columns)}"
        )


def scan_sponsors(sponsor_links: DataFrame) -> DataFrame:
    """The sponsor rows as six string columns, after checking the header."""
    check_sponsor_header(sponsor_links.columns)
    return sponsor_links.select(*[F.col(c).cast("string").alias(c) for c in schemas.SPONSOR_COLUMNS])


def read_sponsor_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a sponsor list kept as CSV with a header line.

    The header is checked before any row is used; every value stays a
    string, and an empty field is NULL.
    """
    header = spark.read.option("header", True).option("inferSchema", False).csv(path).columns
    check_sponsor_header(header)
    df = (
        spark.read.schema(schemas.SPONSOR_LINKS)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return scan_sponsors(df)
