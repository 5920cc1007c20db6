"""Setting up a warehouse: its tables, the history of both sources and every mart day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fxmart.plans.ingest import RATE_LOAD, TRANSFER_LOAD, load_batch
from fxmart.plans.mart import refresh_listed
from fxmart.sources import fs
from fxmart.sources.warehouse import DAY_TABLES, STAGED_TRANSFERS, Warehouse


class TableExistsError(ValueError):
    """The warehouse already has tables, and no reset was asked for."""


def create_tables(wh: Warehouse, reset: bool = False) -> None:
    """Create the empty staging tables and the mart; if one exists, raise, or with ``reset`` empty them all."""
    found = [t for t in DAY_TABLES if fs.exists(wh.spark, wh.path(t))]
    if found and not reset:
        raise TableExistsError(f"{wh.root} already holds {', '.join(found)}")
    wh.init_tables(reset=reset)


def init_warehouse(wh: Warehouse, transfers: DataFrame, rates: DataFrame, reset: bool = False) -> dict:
    """Create the tables, load all rows of both sources as one batch each and build every mart day."""
    create_tables(wh, reset)
    counts = {"rates": load_batch(wh, RATE_LOAD, rates, "history-rates"), "transfers": load_batch(wh, TRANSFER_LOAD, transfers, "history-transfers")}
    return {**counts, "mart": refresh_listed(wh, wh.written_days(STAGED_TRANSFERS), "history-mart")}
