"""The daily schedule: the daily run, range backfills and a full replay.

The daily run ingests the run day's rates and transfers, then refreshes the
mart for the day before. A backfill does the same for a range of days in one
job per table instead of one job per day: every day's rows are prepared as
that day's load would prepare them, and for a key loaded on several days the
latest day wins, so the result equals running the days in order.

Ingesting day D only touches staging days D and D+1 (a time rounded up from
23:59:59.5 lands on D+1), so a day's staging rows are final once the days up
to it are ingested. That is why a replay can ingest the whole span first and
refresh every mart day afterwards.
"""

from __future__ import annotations

import datetime as dt
from typing import Callable, TypeVar

from pyspark.sql import DataFrame

from fxmart.functions.timefn import as_date
from fxmart.plans.ingest import RATE_LOAD, TRANSFER_LOAD, DuplicateKeyError, ingest_range, ingest_rates_day, ingest_transfers_day
from fxmart.plans.mart import MartValueError, refresh_days, refresh_mart_day
from fxmart.sources.warehouse import Warehouse

T = TypeVar("T")

# Failures that a retry would only repeat.
DETERMINISTIC_ERRORS = (DuplicateKeyError, MartValueError)


def with_retry(step: Callable[[], T], retries: int = 1) -> T:
    """Run ``step``, retrying up to ``retries`` times after a transient failure."""
    for attempt in range(retries + 1):
        try:
            return step()
        except DETERMINISTIC_ERRORS:
            raise
        except Exception:
            if attempt == retries:
                raise
    raise AssertionError("unreachable")


def daily_run(
    wh: Warehouse,
    transfers: DataFrame,
    rates: DataFrame,
    logical_date: dt.date | str,
    retries: int = 1,
    run_id: str | None = None,
) -> dict:
    """Ingest day ``logical_date`` of both sources, then refresh the mart for the day before.

    The refresh reads only the previous day, which the day's ingests cannot
    change, so the three steps do not wait on each other's results. The same
    ``run_id`` makes a restarted run pick up where the stopped one left off.
    """
    day = as_date(logical_date)
    run_id = run_id or f"daily-{day}"
    return {
        "rates": with_retry(lambda: ingest_rates_day(wh, rates, day, run_id=f"{run_id}-rates"), retries),
        "transfers": with_retry(lambda: ingest_transfers_day(wh, transfers, day, run_id=f"{run_id}-transfers"), retries),
        "mart": with_retry(lambda: refresh_mart_day(wh, day, run_id=f"{run_id}-mart"), retries),
    }


def backfill(
    wh: Warehouse,
    transfers: DataFrame,
    rates: DataFrame,
    first: dt.date | str,
    last: dt.date | str,
    on_error: str = "raise",
) -> dict:
    """Ingest ``first``..``last`` of both sources and rebuild the mart days of the range."""
    first, last = as_date(first), as_date(last)
    return {
        "rates": ingest_range(wh, RATE_LOAD, rates, first, last),
        "transfers": ingest_range(wh, TRANSFER_LOAD, transfers, first, last),
        "mart": refresh_days(wh, first, last, on_error),
    }


def replay(wh: Warehouse, transfers: DataFrame, rates: DataFrame, first: dt.date | str, last: dt.date | str) -> dict:
    """The daily schedule from ``first`` to ``last``, then the refresh of ``last``.

    Day D's run refreshes D-1, so the mart days ``first - 1``..``last`` are
    rebuilt; a day whose refresh would raise keeps its stored rows.
    """
    first, last = as_date(first), as_date(last)
    return {
        "rates": ingest_range(wh, RATE_LOAD, rates, first, last),
        "transfers": ingest_range(wh, TRANSFER_LOAD, transfers, first, last),
        "mart": refresh_days(wh, first - dt.timedelta(days=1), last, "keep"),
    }
