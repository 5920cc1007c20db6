"""Refreshing the mart from staging.

The mart holds, per day and currency, the converted total, distinct
operations, distinct senders and operations per sender (see
:mod:`fxmart.operators.metrics`). A refresh recomputes whole days from
staging and replaces exactly those day partitions, so it is safe to repeat.

Before anything is written, each computed row is checked against the stored
types: a figure that does not fit makes the refresh raise (or, when asked,
leaves that day's stored rows as they were), and a row with a null currency or
total is quarantined instead of written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmart.functions.timefn import as_date
from fxmart.operators.metrics import aggregate_wide, converted_rows, stored_metrics
from fxmart.plans.ingest import batch_days, finish_account_merges
from fxmart.plans.runs import RunFolder
from fxmart.sources.versions import Versions
from fxmart.sources.warehouse import MART_TABLE, QUARANTINE_MART, STAGED_RATES, STAGED_TRANSFERS, Warehouse
from fxmart.specs import MART_COLUMNS


class MartValueError(ArithmeticError):
    """A computed mart figure does not fit its stored type."""


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def compute_days(wh: Warehouse, days: list[dt.date], chargebacks: str = "keep") -> DataFrame:
    """Mart rows of ``days`` from staging, in stored types with ``day`` and ``fits``.

    Only the staging partitions of those days are read, and for ``exclude`` also
    the chargeback rows of all days.
    """
    tx = wh.read(STAGED_TRANSFERS, days)
    rates = wh.read(STAGED_RATES, days)
    history = None if chargebacks == "keep" else wh.read(STAGED_TRANSFERS)
    return stored_metrics(aggregate_wide(converted_rows(tx, rates, chargebacks, min(days), max(days), history=history)))


def _writable() -> F.Column:
    return F.col("currency_from").isNotNull() & F.col("amount_total").isNotNull()


def _unwritable(rows: DataFrame) -> DataFrame:
    """The rows that the mart refuses, with the reason."""
    reason = F.when(F.col("currency_from").isNull(), F.lit("null_currency")).otherwise(F.lit("null_total"))
    return rows.where(~_writable()).select(*MART_COLUMNS, reason.alias("reason"))


def refresh_days(
    wh: Warehouse,
    first: dt.date | str,
    last: dt.date | str,
    on_error: str = "raise",
    run_id: str | None = None,
) -> dict:
    """Recompute the mart days ``first``..``last`` and replace them.

    ``on_error`` is ``raise`` (a day whose figures do not fit its types stops
    the job before any write) or ``keep`` (such days keep their stored rows;
    the other days are replaced). Days left without rows are emptied.
    Returns the days written, emptied and kept.
    """
    first, last = as_date(first), as_date(last)
    return refresh_listed(wh, days_between(first, last), f"mart-{first}-{last}", on_error, run_id)


def refresh_listed(wh: Warehouse, days: list[dt.date], load_name: str, on_error: str = "raise", run_id: str | None = None) -> dict:
    """As :func:`refresh_days`, for any days; ``load_name`` names the rows it quarantines."""
    if not days:
        return {"written": [], "kept": [], "emptied": []}
    finish_account_merges(wh)
    run = RunFolder(wh.spark, wh.namespace, run_id or load_name)
    rows = run.write("rows", compute_days(wh, days))
    failed = sorted(r["day"] for r in rows.where(~F.col("fits")).select("day").distinct().collect())
    if failed and on_error == "raise":
        run.release()
        raise MartValueError(f"mart figures of {failed[0]} do not fit their stored types")
    ok = rows.where(~F.col("day").isin(failed)) if failed else rows
    good = ok.where(_writable())
    written = sorted(r["day"] for r in good.select("day").distinct().collect())
    # Days with rows are swapped in when the write commits; days left without
    # rows are emptied afterwards.
    wh.overwrite_days(MART_TABLE, good.select(*MART_COLUMNS, "day"))
    emptied = sorted(set(days) - set(written) - set(failed))
    if emptied:
        wh.clear_days(MART_TABLE, batch_days(wh.read(MART_TABLE, emptied)))
    wh.overwrite_load(QUARANTINE_MART, load_name, _unwritable(ok))
    run.release()
    return {"written": written, "kept": failed, "emptied": emptied}


def publish_days(
    wh: Warehouse, versions: Versions, days: list[dt.date], load_name: str, chargebacks: str = "keep", others: DataFrame | None = None
) -> None:
    """Recompute the mart rows of ``days`` and publish them, with the ``others`` as they are, in one step.

    ``others`` are the rows of the current version unless given. A figure that doesn't fit its type
    raises, and readers keep the version they have. Rows without currency or total are quarantined; days without
    rows end up empty.
    """
    finish_account_merges(wh)
    run = RunFolder(wh.spark, wh.namespace, load_name)
    others = versions.read() if others is None else others
    if days:
        rows = run.write("rows", compute_days(wh, days, chargebacks))
        if not rows.where(~F.col("fits")).isEmpty():
            run.release()
            raise MartValueError(f"{load_name}: mart figures do not fit their stored types")
        wh.overwrite_load(QUARANTINE_MART, load_name, _unwritable(rows))
        others = others.where(~F.to_date("date_update").isin(days)).select(*MART_COLUMNS)
        others = others.unionByName(rows.where(_writable()).select(*MART_COLUMNS))
    versions.publish(others)
    run.release()


def refresh_mart_day(wh: Warehouse, logical_date: dt.date | str, run_id: str | None = None) -> dict:
    """Replace the mart rows of the day before ``logical_date``."""
    day = as_date(logical_date) - dt.timedelta(days=1)
    return refresh_days(wh, day, day, "raise", run_id)


def clear_day(wh: Warehouse, day: dt.date | str) -> None:
    """Delete one day's mart rows, leaving every other day untouched."""
    wh.clear_days(MART_TABLE, [as_date(day)])
