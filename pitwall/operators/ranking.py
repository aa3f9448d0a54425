"""Row numbers in a total order over a whole DataFrame, without a single-task window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row to one
task.  Here the frame is range-partitioned on the order instead, each
partition numbers its own rows, and a prefix sum of the partition sizes (one
row per partition, so its size is bounded by the partition count) is
broadcast back as offsets.  The range-partitioned frame is checkpointed to
the session's checkpoint folder first, so both passes see the same
partitions even if an executor is lost in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import checkpoint_root

_PID = "__pid"


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... in ``order``, which must be a total order."""
    checkpoint_root(df.sparkSession)
    parts = df.repartitionByRange(*order).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)
    sizes = parts.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        _PID,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    local = parts.withColumn("__local", F.row_number().over(Window.partitionBy(_PID).orderBy(*order)))
    ranked = local.join(F.broadcast(offsets), on=_PID, how="inner")
    return ranked.withColumn(name, (F.col("__offset") + F.col("__local")).cast("int")).drop(
        _PID, "__local", "__offset"
    )
