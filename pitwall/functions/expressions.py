"""Scalar column expressions of the price-change mart and its reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Turn NaN into NULL; NaN would otherwise poison means and sort above every number."""
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def price_change_pct(before: Column | str, after: Column | str) -> Column:
    """``((after - before) / before) * 100``, unrounded.

    NULL when ``before`` is zero or either close is NULL, so the result is
    never infinite or NaN.
    """
    b, a = _col(before), _col(after)
    return F.try_divide(a - b, b) * 100


def constructor_label(constructor_id: Column | str, constructor_name: Column | str) -> Column:
    """Display label of a team: its known name, else the id itself."""
    return F.coalesce(_col(constructor_name), _col(constructor_id))


def change_direction(pct: Column | str) -> Column:
    """``'green'`` for a rise, ``'red'`` otherwise (zero and NULL included)."""
    return F.when(_col(pct) > 0, F.lit("green")).otherwise(F.lit("red"))
