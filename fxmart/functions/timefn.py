"""Time expressions on zone-free timestamps.

Every timestamp here is ``timestamp_ntz``. The expressions never pass through
the session time zone, so results do not depend on how the session is set up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_to_second(ts: Column | str) -> Column:
    """Round a timestamp half up to the whole second.

    A fraction of .5 s or more goes up, so 23:59:59.5 becomes midnight of the
    next day; null stays null. Stays ``timestamp_ntz``.
    """
    ts = _col(ts)
    frac = (F.extract(F.lit("SECOND"), ts) * _MICROS).cast("long") % _MICROS
    shift = F.when(frac >= _MICROS // 2, F.lit(_MICROS) - frac).otherwise(-frac)
    return F.timestamp_add("MICROSECOND", shift, ts)


def day_of(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def midnight(day: Column | str) -> Column:
    """Midnight of a date, as ``timestamp_ntz``."""
    return _col(day).cast("timestamp_ntz")


def as_date(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def day_range(ts: Column | str, first: str | dt.date, last: str | dt.date | None = None) -> Column:
    """Half-open range test ``first <= ts < last + 1 day`` on a timestamp.

    Written as a comparison against literals so that Parquet and JDBC sources
    receive it as a pushed filter.
    """
    first = as_date(first)
    last = as_date(last) if last is not None else first
    start = dt.datetime.combine(first, dt.time())
    end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    ts = _col(ts)
    return (ts >= ntz_literal(start)) & (ts < ntz_literal(end))


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal built from text, so no time zone takes part."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
