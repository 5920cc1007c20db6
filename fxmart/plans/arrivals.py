"""Loading by time of arrival, so rows that reach the source late aren't missed by the load of their own day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from fxmart.functions.timefn import as_date, day_range
from fxmart.operators.merge import kept_rows
from fxmart.plans.ingest import TRANSFER_LOAD, batch_days, publish_load, stage_load
from fxmart.plans.mart import refresh_listed
from fxmart.sources.warehouse import Warehouse
from fxmart.specs import TRANSFERS


def ingest_arrivals(wh: Warehouse, arrivals: DataFrame, first: dt.date | str, end: dt.date | str) -> dict:
    """Upsert all transfers that arrived from ``first`` up to, not including, ``end``, and refresh the mart days they touch.

    ``arrivals`` holds the transfers columns and ``arrived_at``. Every day with an upserted row
    is refreshed even if the row was known, so a run that stopped before the refresh is put right by running it again.
    """
    first, end = as_date(first), as_date(end)
    load_name = f"arrivals-{first}-{end}"
    rows = arrivals.where(day_range("arrived_at", first, end - dt.timedelta(days=1))).select(*TRANSFERS.columns)
    run = stage_load(wh, TRANSFER_LOAD, rows, load_name)
    if run is None:
        return {"days": []}
    days = batch_days(kept_rows(run.load("batch"), TRANSFERS))
    counts = publish_load(wh, TRANSFER_LOAD, run, load_name)
    return {**counts, "days": days, "mart": refresh_listed(wh, days, f"mart-{load_name}")}
