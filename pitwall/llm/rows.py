"""Small helpers shared by the corpus operators: text batches, row numbers, table reads."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.plans.warehouse import materialize

_ROW = "__row"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a corpus folder (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut Arrow batches into slices of at most ``rows`` rows, with the last column as texts (null: empty).

    Only one slice at a time is held as Python strings.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part, [t or "" for t in part.column(part.num_columns - 1).to_pylist()]


def text_parts(batches: Iterator[pa.RecordBatch], size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into parts whose last column has at most ``size`` bytes of text, or one row."""
    for batch in batches:
        ends = pc.cumulative_sum(pc.binary_length(batch.column(batch.num_columns - 1)).fill_null(0).cast(pa.int64())).to_numpy()
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end


def number_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """``df`` with ``name`` = 0, 1, 2, ... (long) in ``order``; rows equal in ``order`` come in any order.

    The rows are range-partitioned and sorted, stored once, and numbered by
    partition offset plus place in the partition: no task sees more than its
    range, and the offsets hold one row per partition.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = materialize(ordered.withColumn(_ROW, F.monotonically_increasing_id()))
    part = F.shiftright(_ROW, 33)
    sizes = stored.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    within = F.col(_ROW).bitwiseAND(F.lit((1 << 33) - 1))
    numbered = stored.join(F.broadcast(offsets), part == F.col("__part"))
    return numbered.withColumn(name, F.col("__start") + within).drop(_ROW, "__part", "__start")
