"""Warehouse tables: Spark catalog tables in one database, replaced or merged by partition.

Tables are managed by the session's catalog; the library names tables, never
paths, and leaves replacing their files to Spark's ``INSERT OVERWRITE``.

Writes are made restartable:

* New content is materialized as Parquet (in a new folder below the
  session's shared checkpoint folder) before any table is touched, so a
  failed read of the inputs leaves the old tables in place, and no plan
  overwrites a table it is still reading.
* A merge rewrites whole partitions from stored rows that stay plus the new
  rows, with dynamic partition overwrite: rerunning the same merge, or
  resuming after a stop, writes the same partitions again.
* Columns are always matched by name before ``insertInto`` (which is
  positional).
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping, Sequence
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.session import new_run_folder

RAW_RACE_RESULTS = "raw_race_results"
RAW_TICKER_DATA = "raw_ticker_data"
RAW_RESULT_SOURCES = "raw_race_results_sources"
STG_RACE_RESULTS = "stg_race_results"
STG_RACE_RESULTS_REJECTS = "stg_race_results_rejects"
STG_TICKER_DATA = "stg_ticker_data"
TICKER_VARIATION = "ticker_variation"
TICKER_VARIATION_LIVE = "ticker_variation_live"
MISSING_PRICE_WINDOWS = "missing_price_windows"
PAYLOAD_QUARANTINE = "payload_quarantine"
UNKNOWN_CONSTRUCTORS = "unknown_constructor_rows"
ROUNDS_IN_PROGRESS = "rounds_in_progress"

#: Partition columns of the partitioned tables.  Raw results are rewritten a
#: season at a time and window bars a race date at a time; both are small
#: units whose count grows with the calendar, not with the bars.
PARTITIONS = {
    RAW_RACE_RESULTS: ["series", "season"],
    RAW_TICKER_DATA: ["race_date"],
    STG_RACE_RESULTS: ["series", "season"],
    STG_TICKER_DATA: ["race_date"],
    TICKER_VARIATION: ["series", "season"],
    RAW_RESULT_SOURCES: ["series"],
    TICKER_VARIATION_LIVE: ["series", "season"],
    "price_bars_daily": ["trading_month"],
}

#: Tables that a rebuild copies row by row from one with the same partitions.  The files it
#: reads hold one partition each, so the rows need no shuffle before they are written.
COPIES = {STG_TICKER_DATA}


#: The folders that :func:`materialize` has written in the load that is running, if any.
_stages: ContextVar[list[str] | None] = ContextVar("stages", default=None)


def removes_stages(load: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a load so that the copies it materializes go when it ends, whether it succeeds or fails.

    The load must return a stored table, not a plan over such a copy.  Its first
    argument is the warehouse.  A load inside another one leaves this to the outer one.
    """

    @functools.wraps(load)
    def run(wh: Warehouse, *args: Any, **kwargs: Any) -> DataFrame:
        if _stages.get() is not None:
            return load(wh, *args, **kwargs)
        made: list[str] = []
        token = _stages.set(made)
        try:
            return load(wh, *args, **kwargs)
        finally:
            _stages.reset(token)
            context = wh.spark.sparkContext
            for folder in made:
                path = context._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)

    return run


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage: store it as Parquet below the shared checkpoint folder.

    The stored copy is columnar, so later steps read only the columns they
    select and push their filters into the scan, and the plan is computed in
    a single job.  Each call writes to a new folder, so a retried step never
    reads a half-written copy of an earlier one.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, "stage")
    stages = _stages.get()
    if stages is not None:
        stages.append(folder)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def matching(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of ``df`` with all columns of ``keys``; NULL matches NULL."""
    renamed = keys.select(*[F.col(c).alias(f"__{c}") for c in keys.columns])
    on = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in keys.columns]
    return df.join(renamed, on=on, how=how)


def within_bounds(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` between the least and greatest value of each column of ``keys``; NULLs stay if ``keys`` has any.

    A first cut before an exact join: on partition columns, literal bounds let
    the scan skip the partitions outside them.
    """
    typed = keys.select(*[F.col(c).cast(df.schema[c].dataType).alias(c) for c in keys.columns])
    found = typed.agg(*[f(c) for c in keys.columns for f in (F.min, F.max, lambda c: F.max(F.col(c).isNull()))]).first()
    for i, c in enumerate(keys.columns):
        low, high, has_null = found[3 * i : 3 * i + 3]
        inside = F.col(c).between(F.lit(low), F.lit(high))
        df = df.where(inside | F.col(c).isNull() if has_null else inside)
    return df


def is_empty(df: DataFrame) -> bool:
    """True when ``df`` has no row (reads at most one row)."""
    return len(df.take(1)) == 0


class Warehouse:
    """The tables of one event study, in one catalog database."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    @classmethod
    def create(cls, spark: SparkSession, database: str, location: str | None = None) -> Warehouse:
        """Open ``database``, creating it (at ``location`` when given) if it does not exist."""
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
        return cls(spark, database)

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a table back, with its columns in the declared order."""
        df = self.spark.table(self.name(table))
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return df

    def read_or_none(self, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        return self.read(table, schema) if self.exists(table) else None

    @staticmethod
    def _clustered(df: DataFrame, table: str) -> DataFrame:
        """Cluster rows by the table's partition columns before a partitioned write.

        The ``rebalance`` hint gives each table partition to as few writers as
        possible (few files per partition) while adaptive execution still
        splits a partition that holds a large share of the rows.
        """
        parts = PARTITIONS.get(table, [])
        return df.hint("rebalance", *parts) if parts else df

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace all rows of ``table`` with ``df`` (created when missing)."""
        parts = PARTITIONS.get(table, [])
        if not self.exists(table):
            writer = (df if table in COPIES else self._clustered(df, table)).write.format("parquet").mode("overwrite")
            if parts:
                writer = writer.partitionBy(*parts)
            writer.saveAsTable(self.name(table))
            return
        self._insert(table, df if table in COPIES else self._clustered(df, table), "static")

    def _insert(self, table: str, df: DataFrame, mode: str) -> None:
        """Overwrite all rows of ``table`` (``static``) or the partitions that ``df`` has rows for (``dynamic``).

        ``insertInto`` takes the mode from the session only and ignores it as an option of the writer.
        """
        setting = "spark.sql.sources.partitionOverwriteMode"
        columns = self.spark.table(self.name(table)).columns
        before = self.spark.conf.get(setting)
        self.spark.conf.set(setting, mode)
        try:
            df.select(*columns).write.insertInto(self.name(table), overwrite=True)
        finally:
            self.spark.conf.set(setting, before)

    def overwrite_partitions(self, table: str, df: DataFrame) -> None:
        """Replace the partitions of ``table`` that ``df`` has rows for; others stay."""
        if not self.exists(table):
            self.replace(table, df)
            return
        self._insert(table, self._clustered(df, table), "dynamic")

    def merge(self, table: str, rows: DataFrame, replaced: DataFrame, keys: Sequence[str]) -> None:
        """Replace every stored row whose ``keys`` are in ``replaced`` with ``rows``.

        ``keys`` must include the table's partition columns.  The partitions
        holding a replaced key are rewritten as their other stored rows plus
        ``rows``; the content is materialized before the write.  NULL keys match
        each other.  Partitions left without rows are emptied one by one, since a
        dynamic overwrite keeps those it has no rows for.  If one of them is that
        of a NULL, which SQL can't name for all types, the whole table is written anew.
        """
        parts = PARTITIONS.get(table, [])
        if not set(parts) <= set(keys):
            raise ValueError(f"merge keys {list(keys)} must include the partition columns {parts}")
        replaced_keys = replaced.select(*keys).distinct()
        if not self.exists(table):
            self.replace(table, self._clustered(materialize(rows), table))
            return
        stored = self.spark.table(self.name(table))
        affected = replaced_keys.select(*parts).distinct() if parts else None
        near = stored if affected is None else within_bounds(stored, affected)
        kept = near if affected is None else matching(near, affected, "left_semi")
        kept = matching(kept, replaced_keys, "left_anti")
        content = materialize(kept.unionByName(rows.select(*stored.columns)))
        if not parts:
            self.replace(table, content)
        else:
            touched = matching(near.select(*parts), affected, "left_semi")
            emptied = matching(touched, content.select(*parts).distinct(), "left_anti").distinct().collect()  # table partitions, not rows
            if any(None in tuple(row) for row in emptied):
                self.replace(table, self._clustered(materialize(matching(stored, affected, "left_anti").unionByName(content)), table))
                return
            self.overwrite_partitions(table, content)
            for row in emptied:
                self._empty_partition(table, row.asDict())

    def _empty_partition(self, table: str, partition: Mapping[str, Any]) -> None:
        """Overwrite one partition with no rows."""
        quoted = {c: str(v).replace("\\", "\\\\").replace("'", "\\'") for c, v in partition.items()}
        spec = ", ".join(f"`{c}` = '{v}'" for c, v in quoted.items())
        others = len(self.spark.table(self.name(table)).columns) - len(partition)
        self.spark.sql(f"INSERT OVERWRITE {self.name(table)} PARTITION ({spec}) SELECT {', '.join(['NULL'] * others)} WHERE false")

    def register_views(self, tables: Sequence[str]) -> None:
        """Register tables as temporary views under their own names, for SQL."""
        for t in tables:
            self.spark.table(self.name(t)).createOrReplaceTempView(t)
