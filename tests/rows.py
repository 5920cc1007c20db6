"""Builders for small made-up tables used by the unit tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fxmart.specs import RATES_SCHEMA, TRANSFERS_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def transfers(spark, rows):
    """Rows as (operation_id, from, to, currency, country, status, type, amount, time text)."""
    data = [(*r[:8], ts(r[8]) if r[8] is not None else None) for r in rows]
    return spark.createDataFrame(data, TRANSFERS_SCHEMA)


def rates(spark, rows):
    """Rows as (time text, currency, currency_with, rate text)."""
    data = [(ts(r[0]) if r[0] else None, r[1], r[2], Decimal(r[3]) if r[3] is not None else None) for r in rows]
    return spark.createDataFrame(data, RATES_SCHEMA)


def tx_row(op, frm=1, to=2, cur=430, status="done", ttype="sbp_incoming", amount=100, when="2022-10-01 10:00:00", country="c"):
    return (op, frm, to, cur, country, status, ttype, amount, when)
