"""Date expressions: Monday-Friday business-day offsets and exchange-local trading days.

Spark has no business-day offset, so it is written as integer date arithmetic
on ``weekday`` (Monday = 0 ... Sunday = 6).  No holiday calendar applies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Business days before and after the event that bound its price window.
DAYS_BEFORE = 5
DAYS_AFTER = 6

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def business_days_after(day: Column | str, n: int) -> Column:
    """The ``n``-th Monday-Friday date strictly after ``day`` (``n >= 1``).

    A weekend day counts from the Friday before it; from a weekday ``w``
    (0..4), adding ``n`` business days crosses ``(w + n) // 5`` weekends of
    two days each.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    d = _col(day)
    w = F.weekday(d)
    anchor = F.date_sub(d, F.greatest(w - 4, F.lit(0)))
    anchor_w = F.least(w, F.lit(4))
    return F.date_add(anchor, F.lit(n) + F.floor((anchor_w + n) / 5).cast("int") * 2)


def business_days_before(day: Column | str, n: int) -> Column:
    """The ``n``-th Monday-Friday date strictly before ``day`` (``n >= 1``).

    Mirror image of :func:`business_days_after`: a weekend day counts from
    the Monday after it, and going back from weekday ``w`` crosses
    ``(4 - w + n) // 5`` weekends.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    d = _col(day)
    w = F.weekday(d)
    anchor = F.date_add(d, F.when(w > 4, 7 - w).otherwise(0))
    anchor_w = F.when(w > 4, 0).otherwise(w)
    return F.date_sub(anchor, F.lit(n) + F.floor((4 - anchor_w + n) / 5).cast("int") * 2)


#: A Monday; business-day counts are taken from it.
_MONDAY = "1970-01-05"


def weekdays_before(day: Column | str) -> Column:
    """Number of Monday-Friday dates strictly before ``day``, counted from a fixed Monday.

    Only differences of this count are meaningful: ``weekdays_before(b) -
    weekdays_before(a)`` is the number of Monday-Friday dates in ``[a, b)``.
    """
    days = F.datediff(_col(day), F.lit(_MONDAY))
    return F.floor(days / 7).cast("int") * 5 + F.least(F.pmod(days, F.lit(7)), F.lit(5))


def business_day_offset(day: Column | str, event: Column | str) -> Column:
    """Signed business-day distance of ``day`` from ``event``: -1 is the last weekday
    before it, +1 the first weekday after it, 0 the event day itself.

    Weekend days (some exchanges trade on them) take the offset of the
    nearest weekday on their side of the event, never 0.
    """
    d, e = _col(day), _col(event)
    after = weekdays_before(F.date_add(d, 1)) - weekdays_before(F.date_add(e, 1))
    before = weekdays_before(e) - weekdays_before(d)
    return (
        F.when(d > e, F.greatest(after, F.lit(1)))
        .when(d < e, -F.greatest(before, F.lit(1)))
        .otherwise(F.lit(0))
    )


def window_start(day: Column | str, days_before: int = DAYS_BEFORE) -> Column:
    """First day of an event's price window (inclusive)."""
    return business_days_before(day, days_before)


def window_end(day: Column | str, days_after: int = DAYS_AFTER) -> Column:
    """Day after the last day of an event's price window (exclusive)."""
    return business_days_after(day, days_after)


def window_days(day: Column | str, days_before: int = DAYS_BEFORE, days_after: int = DAYS_AFTER) -> Column:
    """Every calendar day of the window ``[start, end)`` as an array of dates.

    Whatever the weekday, a bar on any of these days belongs to the window
    (some exchanges trade on weekends).  The array holds at most 17 dates for
    the default window, which keeps the range join an equi-join.
    """
    return F.sequence(window_start(day, days_before), F.date_sub(window_end(day, days_after), 1))


def local_date(ts: Column | str, tz: Column | str) -> Column:
    """Calendar date of the instant ``ts`` in the IANA zone ``tz``.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant (daylight saving included); the day number is then taken from the
    shifted epoch micros, so the result does not depend on the session zone.
    """
    shifted = F.from_utc_timestamp(_col(ts), _col(tz))
    return F.date_from_unix_date(F.floor(F.unix_micros(shifted) / _MICROS_PER_DAY).cast("int"))


def iso_date(day: Column | str) -> Column:
    """A date as a ``yyyy-MM-dd`` string."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def parse_iso_date(text: Column | str) -> Column:
    """A ``yyyy-MM-dd`` string (surrounding spaces ignored) as a date; NULL when it does not parse."""
    return F.try_to_date(F.trim(_col(text)), "yyyy-MM-dd")


def parse_int(text: Column | str) -> Column:
    """A string (surrounding spaces ignored) as an integer; NULL when it is not one."""
    return F.trim(_col(text)).try_cast("int")
