"""Keeping a stored mart free of charged-back operations.

A chargeback may come months after its operation, and then the day of the operation reports too much. So each load looks
up which earlier days hold operations that its chargebacks concern, and rewrites exactly those days with its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from fxmart.functions.predicates import is_chargeback, is_eligible
from fxmart.functions.timefn import as_date, day_range
from fxmart.plans.ingest import RATE_LOAD, TRANSFER_LOAD, ingest_range
from fxmart.plans.mart import days_between, publish_days
from fxmart.sources.versions import Versions
from fxmart.sources.warehouse import STAGED_TRANSFERS, Warehouse


def charged_days(wh: Warehouse, first: dt.date, last: dt.date) -> list[dt.date]:
    """The days with counted rows of operations that have a chargeback dated ``first`` to ``last``."""
    charged = wh.read(STAGED_TRANSFERS, days_between(first, last)).where(is_chargeback() & day_range("transaction_dt", first, last))
    rows = wh.read(STAGED_TRANSFERS).where(is_eligible())
    days = rows.join(charged.select("operation_id").distinct(), "operation_id", "left_semi").select("day").distinct()
    return sorted(r["day"] for r in days.collect())


def restate_chargebacks(
    wh: Warehouse, versions: Versions, transfers: DataFrame, rates: DataFrame, first: dt.date | str, last: dt.date | str
) -> dict:
    """Ingest ``first``..``last`` and publish the mart with those days and every earlier one their chargebacks change.

    Operations with a chargeback of any date are left out of all rewritten days. Readers of
    ``versions`` see all rewritten days at once. Running it again changes nothing. Returns the load counts and the
    other days it rewrote.
    """
    first, last = as_date(first), as_date(last)
    counts = {"rates": ingest_range(wh, RATE_LOAD, rates, first, last), "transfers": ingest_range(wh, TRANSFER_LOAD, transfers, first, last)}
    period = days_between(first, last)
    others = sorted(set(charged_days(wh, first, last)) - set(period))
    publish_days(wh, versions, others + period, f"chargebacks-{first}-{last}", "exclude")
    return {**counts, "restated_days": others}
