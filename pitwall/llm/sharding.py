"""Shards of documents along a Hilbert curve, so that readers can prune files by several columns.

Each metadata column is cut into 32 cells of about equal row counts, the cells
are the coordinates of a Hilbert curve, and the documents, sorted by their place
on it, are cut into runs.  Neighbours on the curve are neighbours in every
column, so each shard covers a small box of the metadata.
"""

from __future__ import annotations

import os.path
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.rows import number_rows

BITS = 5


def hilbert_index(cells: Sequence[Column], bits: int = BITS) -> Column:
    """The place of a row's ``cells`` (below 2**bits) on the Hilbert curve.

    Undoes the curve's turns from the largest cells to the smallest, then reads
    the coordinates' bits in Gray code order.
    """

    def turn_back(x: Column, step: Column) -> Column:
        low = step["low"]
        own = F.element_at(x, step["axis"] + 1)
        upper = own.bitwiseAND(low + 1) != 0
        swap = x[0].bitwiseXOR(own).bitwiseAND(low)
        change = lambda i: F.when(upper & (i == 0), low).when(~upper & ((i == 0) | (i == step["axis"])), swap).otherwise(0)
        return F.transform(x, lambda v, i: v.bitwiseXOR(change(i)))

    def place(x: Column) -> Column:
        gray = [x[0]]
        for i in range(1, len(cells)):
            gray.append(gray[-1].bitwiseXOR(x[i]))
        turns = F.lit(0).cast("long")
        for bit in range(bits - 1, 0, -1):
            turns = turns.bitwiseXOR(F.getbit(gray[-1], F.lit(bit)).cast("long") * ((1 << bit) - 1))
        at = F.lit(0).cast("long")
        for bit in range(bits - 1, -1, -1):
            for g in gray:
                at = at * 2 + F.getbit(g.bitwiseXOR(turns), F.lit(bit)).cast("long")
        return at

    steps = [(axis, (1 << bit) - 1) for bit in range(bits - 1, 0, -1) for axis in range(len(cells))]
    each = F.array(*[F.struct(F.lit(a).alias("axis"), F.lit(low).cast("long").alias("low")) for a, low in steps])
    return F.aggregate(each, F.array(*[c.cast("long") for c in cells]), turn_back, place)


def _ordered_number(column: Column, prefix: int) -> Column:
    """A string's next seven bytes after the common prefix, as a number in the strings' order."""
    some = F.substring(F.encode(column, "UTF-8"), prefix + 1, 7)
    return F.conv(F.rpad(F.hex(some), 14, "0"), 16, 10).cast("long")


def cells(df: DataFrame, columns: Sequence[str], bits: int = BITS) -> DataFrame:
    """``df`` with each column's quantile cell ``__cell<i>``, from 0 to 2**bits - 1; nulls are in cell 0."""
    texts = [c for c in columns if isinstance(df.schema[c].dataType, T.StringType)]
    prefix = {}
    if texts:
        ends = df.agg(*[F.struct(F.min(c), F.max(c)) for c in texts]).first()
        prefix = {c: len(os.path.commonprefix([e[0] or "", e[1] or ""]).encode()) for c, e in zip(texts, ends)}
    values = [_ordered_number(F.col(c), prefix[c]) if c in prefix else F.col(c).cast("double") for c in columns]
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    bounds = df.agg(*[F.percentile_approx(v, shares, 10_000) for v in values]).first()
    out = {}
    for i, (value, cuts) in enumerate(zip(values, bounds)):
        cuts = F.array(*[F.lit(c) for c in sorted(cuts or [])])
        out[f"__cell{i}"] = F.coalesce(F.size(F.filter(cuts, lambda c, value=value: c < value)), F.lit(0)) if bounds[i] else F.lit(0)
    return df.withColumns(out)


def shard(
    docs: DataFrame,
    shards: int,
    columns: Sequence[str] = ("lang", "source"),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deal every document to one of ``shards`` runs of the curve whose row counts are at most one apart.

    The curve runs over ``columns`` and the size: UTF-8 bytes plus 16 (null
    text: 16).  Returns id_col, size, text_crc32 (null text: that of an empty
    one), place on the curve, shard and slot, the row's gapless place in its
    shard.  Equal texts with equal metadata are neighbours.  Repeated rows and
    rows without an id are dealt like any other; other columns are ignored; an
    empty table gives an empty result.
    """
    rows = docs.select(
        F.col(id_col).alias("__id"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 16).cast("long").alias("__size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit(""))).alias("__crc"),
        *[F.col(c).alias(f"__m{i}") for i, c in enumerate(columns)],
    )
    named = [*[f"__m{i}" for i in range(len(columns))], "__size"]
    curve = hilbert_index([F.col(f"__cell{i}") for i in range(len(named))])
    placed = cells(rows, named).select("__id", "__size", "__crc", curve.alias("curve"))
    total = placed.count()
    ranked = number_rows(placed, [F.col("curve"), F.col("__size"), F.col("__crc"), F.col("__id")], "__rank")
    own = F.expr(f"(__rank * {shards}) div {max(total, 1)}")
    first = F.expr(f"(__shard * {total} + {shards - 1}) div {shards}")
    return ranked.withColumn("__shard", own).select(
        F.col("__id").alias(id_col),
        F.col("__size").alias("size"),
        F.col("__crc").alias("text_crc32"),
        "curve",
        F.col("__shard").cast("int").alias("shard"),
        (F.col("__rank") - first).alias("slot"),
    )
