"""Latest row per key, as one partial-aggregatable ``max`` over a struct.

``max(struct(order..., payload...))`` orders structs field by field with NULL
lowest, so the greatest ordering tuple wins and later fields break ties.  It
plans as a sort aggregate with a map-side partial step: a key that holds a
large share of the rows (a ticker re-fetched many times, a resource retried
over and over) is reduced inside each input partition before the shuffle,
so no task ever receives a whole hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PICK = "__latest"


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest.

    ``order`` columns are compared in turn, NULL lowest; ``payload`` columns are
    carried along from the chosen row.  NULL keys group together.  Returns
    ``keys`` followed by the distinct ``order`` and ``payload`` columns.
    """
    carried = list(dict.fromkeys([*order, *payload]))
    picked = df.groupBy(*keys).agg(F.max(F.struct(*carried)).alias(_PICK))
    return picked.select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in carried])
